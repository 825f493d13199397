SELECT event_id, camera_id, location, latitude, longitude, timestamp, source_file
FROM camera_events WHERE source_file IN (SELECT path FROM image_files)
