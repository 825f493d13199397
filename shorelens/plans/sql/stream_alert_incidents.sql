WITH pauses AS (
    SELECT *, appended_at
        >= lag(appended_at) OVER (PARTITION BY message_key ORDER BY appended_at) + INTERVAL 15 MINUTES AS opens
    FROM alerted WHERE message_key IS NOT NULL
), incidents AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY message_key ORDER BY appended_at) AS incident FROM pauses
)
SELECT message_key AS camera_id, min(appended_at) AS started_at, max(appended_at) AS ended_at, count(*) AS n_alerts,
    count(DISTINCT contents) FILTER (octet_length(contents) > 0) AS n_photos
FROM incidents GROUP BY message_key, incident
