SELECT camera_id, received_at AS silent_from, coalesce(next_at, newest) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds, next_at IS NULL AS ongoing
FROM (
    SELECT *, lead(received_at) OVER (PARTITION BY camera_id ORDER BY received_at) AS next_at,
        max(received_at) OVER () AS newest
    FROM camera_events
)
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 86400000000
