SELECT camera_id, count(*) AS n_events,
    count(*) - count(event_time) AS n_bad_time, count(*) - count(lat) AS n_bad_position,
    count(*) FILTER (trim(location, ' ') = '') AS n_blank_location,
    count(*) FILTER (trim(source_file, ' ') = '') AS n_blank_file,
    count(event_time)
        FILTER (lat IS NOT NULL AND trim(location, ' ') <> '' AND trim(source_file, ' ') <> '') AS n_clean,
    count(*) - count(DISTINCT (location, latitude, longitude, timestamp, source_file)) AS n_repeats
FROM typed_events GROUP BY camera_id
