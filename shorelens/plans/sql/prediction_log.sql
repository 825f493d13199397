SELECT event_id, 'started' AS stage, source_file, NULL::VARCHAR AS label, NULL::FLOAT AS probability
FROM camera_events WHERE source_file IN (SELECT path FROM image_files)
UNION ALL
SELECT event_id, 'matched', source_file, label, probability
FROM classified WHERE source_file IN (SELECT path FROM image_files)
