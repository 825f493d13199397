SELECT event_id, received_at, camera_id, location, latitude, longitude, timestamp, source_file
FROM camera_events
QUALIFY row_number() OVER (
    PARTITION BY camera_id, location, latitude, longitude, timestamp, source_file ORDER BY received_at, event_id) = 1
