SELECT day, locationname, predictionlabel, count(*) AS n_records,
    avg(probability) AS mean_probability, max(probability) AS max_probability,
    date_trunc('week', min(appended_at) AT TIME ZONE 'UTC')::DATE AS first_load,
    date_trunc('week', max(appended_at) AT TIME ZONE 'UTC')::DATE AS last_load
FROM tracked WHERE day IS NOT NULL GROUP BY day, locationname, predictionlabel
