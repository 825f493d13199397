WITH busy AS (
    SELECT predictionlabel, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour,
        count(*) AS n, avg(probability) AS mean_probability
    FROM tracked WHERE event_time IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT predictionlabel, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM busy GROUP BY predictionlabel
)
SELECT predictionlabel, hour AT TIME ZONE 'UTC' AS hour_start, coalesce(n, 0) AS n_records, mean_probability,
    (sum(coalesce(n, 0)) OVER (PARTITION BY predictionlabel ORDER BY hour ROWS 23 PRECEDING))::BIGINT AS n_last_24h
FROM hours LEFT JOIN busy USING (predictionlabel, hour)
