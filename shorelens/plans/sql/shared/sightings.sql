-- The speedboat events with a valid position, also as points in space.
SELECT event_id, camera_id, event_time, lat, lon,
    [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS direction
FROM typed_events JOIN winners ON path = source_file
WHERE label = 'speedboat' AND lat IS NOT NULL
