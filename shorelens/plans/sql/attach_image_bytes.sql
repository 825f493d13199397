SELECT event_id, camera_id, source_file, octet_length(content) AS n_bytes, content AS image_bytes
FROM camera_events JOIN image_files ON path = source_file
