SELECT event_id, review_id, camera_id AS message_key, old_label, new_label,
       CASE 'speedboat' WHEN new_label THEN 'delete' WHEN old_label THEN 'insert' ELSE 'update' END AS index_action,
       CASE WHEN octet_length(content) > 0 THEN
           CASE 'speedboat' WHEN new_label THEN 'alert' WHEN old_label THEN 'retraction' END
       END AS chat_action,
       CASE WHEN chat_action = 'alert' THEN
           'This speedboat has been detected by the camera installed in ' || location || ' at ' || "timestamp"
       END AS caption,
       CASE WHEN chat_action = 'alert' THEN sha256(content) END AS photo_sha256,
       nullif(last_label, 'speedboat') AS indexed_label
FROM (
    SELECT classified.*, review_id, true_label AS new_label,
           coalesce(lag(true_label) OVER (PARTITION BY event_id ORDER BY reviewed_at, review_id), label) AS old_label,
           first(true_label) OVER (PARTITION BY event_id ORDER BY reviewed_at DESC, review_id DESC) AS last_label
    FROM classified JOIN image_reviews ON path = source_file
    WHERE true_label IS NOT NULL
)
JOIN image_files ON path = source_file
WHERE old_label <> new_label
