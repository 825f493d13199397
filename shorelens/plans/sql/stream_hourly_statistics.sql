SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    locationname, predictionlabel, count(*) AS n_records,
    min(probability) AS min_probability, avg(probability) AS mean_probability, max(probability) AS max_probability
FROM tracked WHERE event_time IS NOT NULL GROUP BY ALL
