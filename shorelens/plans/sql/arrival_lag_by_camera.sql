SELECT camera_id, count(*) AS n_events,
    list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
    list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_lag_ms,
    max(lag_ms) AS max_lag_ms, count(*) FILTER (event_time < newest) AS n_out_of_order
FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT AS lag_ms,
        max(event_time) OVER (PARTITION BY camera_id ORDER BY received_at, event_id) AS newest
    FROM typed_events WHERE event_time IS NOT NULL
)
GROUP BY camera_id
