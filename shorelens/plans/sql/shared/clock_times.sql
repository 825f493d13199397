-- The instant that each clock text names, or NULL.
SELECT timestamp, CASE
    WHEN regexp_full_match(timestamp, '\d{13}') THEN epoch_ms(try_cast(timestamp AS BIGINT))
    WHEN NOT starts_with(timestamp, '0000') THEN try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0))
END AT TIME ZONE 'UTC' AS event_time
FROM (
    SELECT timestamp, regexp_extract(
        timestamp,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,3})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM (SELECT timestamp FROM camera_events UNION SELECT timestamp FROM tracking_records)
)
