WITH candidates AS (
    SELECT own.event_id, other.event_id AS previous_event_id, other.camera_id AS previous_camera_id,
        epoch_ms(own.event_time) - epoch_ms(other.event_time) AS gap_ms,
        2 * 6371 * asin(least(1, list_distance(own.direction, other.direction) / 2)) AS distance_km
    FROM sightings own JOIN sightings other
        ON other.event_time < own.event_time AND other.event_time >= own.event_time - INTERVAL 30 MINUTES
    WHERE other.camera_id <> own.camera_id AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY own.event_id ORDER BY gap_ms, previous_event_id) = 1
)
SELECT event_id, camera_id, event_time, previous_event_id, previous_camera_id, gap_ms, distance_km
FROM sightings LEFT JOIN candidates USING (event_id) WHERE event_time IS NOT NULL
