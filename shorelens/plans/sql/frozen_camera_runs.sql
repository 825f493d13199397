WITH photos AS (
    SELECT camera_id, path, content, min(received_at) AS seen_at
    FROM camera_events JOIN image_files ON path = source_file WHERE octet_length(content) > 0 GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY seen_at, path)
        - row_number() OVER (PARTITION BY camera_id, content ORDER BY seen_at, path) AS run
    FROM photos
)
SELECT camera_id, first(path ORDER BY seen_at, path) AS first_path, count(*) AS n_photos,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM runs GROUP BY camera_id, content, run HAVING count(*) > 1
