SELECT coalesce(day::VARCHAR, 'unknown') AS event_date, count(*) AS n_records, count(lat) AS n_positions,
    count(DISTINCT date_trunc('week', appended_at AT TIME ZONE 'UTC')) AS n_loads,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM tracked GROUP BY day
