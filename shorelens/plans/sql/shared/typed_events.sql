SELECT camera_events.*, event_time, lat, lon
FROM camera_events JOIN clock_times USING (timestamp) LEFT JOIN geo_points ON point = latitude || ',' || longitude
