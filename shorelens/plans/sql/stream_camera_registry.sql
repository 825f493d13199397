SELECT * FROM (
    SELECT camera_id, count(*) AS n_events, min(received_at) AS first_received, max(received_at) AS last_received
    FROM camera_events GROUP BY camera_id
) LEFT JOIN (
    SELECT camera_id, event_time AS reported_at, location, lat, lon
    FROM typed_events WHERE event_time IS NOT NULL AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY event_time DESC, event_id DESC) = 1
) USING (camera_id)
