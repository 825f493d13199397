SELECT message_key AS camera_id, to_timestamp((floor(epoch(appended_at) / 600) - steps_back) * 600) AS period_start,
    period_start + INTERVAL 30 MINUTES AS period_end, count(*) AS n_alerts
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM alerted WHERE message_key IS NOT NULL)
GROUP BY camera_id, period_start HAVING count(*) >= 5
