-- The valid texts of the form `latitude,longitude`, with their numbers.
SELECT point, try_cast(split_part(point, ',', 1) AS DOUBLE) + 0 AS lat,
    try_cast(split_part(point, ',', 2) AS DOUBLE) + 0 AS lon
FROM (
    SELECT latitude || ',' || longitude AS point FROM camera_events
    UNION SELECT latitudelongitude FROM tracking_records
)
WHERE regexp_full_match(point, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *') AND abs(lat) <= 90 AND abs(lon) <= 180
