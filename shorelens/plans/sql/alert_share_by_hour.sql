SELECT message_key AS camera_id, hour(appended_at AT TIME ZONE 'UTC')::INT AS hour_of_day,
    count(*) FILTER (is_alert) AS n_alerts, count(*) FILTER (NOT is_alert) AS n_tracked,
    n_alerts / count(*) AS alert_share
FROM (
    SELECT message_key, appended_at, true AS is_alert FROM alerted
    UNION ALL SELECT message_key, appended_at, false FROM tracked
)
WHERE message_key IS NOT NULL GROUP BY camera_id, hour_of_day
