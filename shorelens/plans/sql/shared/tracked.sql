-- Each tracking message once, with typed fields.
SELECT DISTINCT tracking_records.*, event_time, (event_time AT TIME ZONE 'UTC')::DATE AS day, lat, lon
FROM tracking_records JOIN clock_times USING (timestamp) LEFT JOIN geo_points ON point = latitudelongitude
