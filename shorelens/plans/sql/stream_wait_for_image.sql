SELECT event_id, source_file,
    CASE WHEN modified_at <= received_at THEN 'ready'
        WHEN modified_at <= received_at + INTERVAL 10 MINUTES THEN 'waited'
        ELSE 'expired' END AS status,
    CASE status WHEN 'ready' THEN received_at WHEN 'waited' THEN modified_at END AS released_at
FROM camera_events LEFT JOIN image_files ON path = source_file
