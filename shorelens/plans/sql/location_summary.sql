SELECT locationname, count(*) AS n_records,
    count(DISTINCT predictionlabel) AS n_labels, count(DISTINCT message_key) AS n_cameras,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon, max(event_time) AS last_time,
    last(predictionlabel ORDER BY event_time, partition_no, log_offset) FILTER (event_time IS NOT NULL) AS last_label
FROM tracked GROUP BY locationname
