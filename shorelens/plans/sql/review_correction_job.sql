SELECT event_id, camera_id AS message_key,
       CASE WHEN true_label = 'speedboat' THEN 'raised'
            WHEN label = 'speedboat' THEN 'retracted'
            ELSE 'relabelled' END AS action,
       label AS predicted_label, true_label, review_id,
       CASE WHEN true_label = 'speedboat' THEN
           'This speedboat has been detected by the camera installed in ' || location || ' at ' || "timestamp"
       END AS caption
FROM classified
JOIN (
    SELECT path, review_id, true_label
    FROM image_reviews
    WHERE true_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY reviewed_at DESC, review_id DESC) = 1
) ON path = source_file
WHERE true_label <> label AND source_file IN (SELECT path FROM image_files)
