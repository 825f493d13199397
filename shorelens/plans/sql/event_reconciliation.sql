SELECT camera_id, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_events,
    count(*) - count(image_files.path) AS n_missing,
    count(image_files.path) - count(recorded_scores.path) AS n_unscored,
    count(recorded_scores.path) - count(label) AS n_rejected,
    count(*) FILTER (label = 'speedboat') AS n_alerts,
    count(*) FILTER (label <> 'speedboat') AS n_tracked,
    count(*) FILTER (modified_at > received_at) AS n_image_late
FROM camera_events
LEFT JOIN image_files ON image_files.path = source_file
LEFT JOIN recorded_scores ON recorded_scores.path = image_files.path
LEFT JOIN winners ON winners.path = recorded_scores.path
GROUP BY camera_id, day
