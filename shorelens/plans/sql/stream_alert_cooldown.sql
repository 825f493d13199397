WITH RECURSIVE passes AS (
    SELECT message_key, min(appended_at) AS passed_at FROM alerted WHERE message_key IS NOT NULL GROUP BY message_key
    UNION ALL
    SELECT message_key, min(appended_at) FROM passes JOIN alerted USING (message_key)
    WHERE appended_at >= passed_at + INTERVAL 10 MINUTES GROUP BY message_key
)
SELECT first(partition_no ORDER BY appended_at, partition_no, log_offset) AS partition_no,
    first(log_offset ORDER BY appended_at, partition_no, log_offset) AS log_offset,
    message_key, passed_at AS appended_at, count(*) - 1 AS n_held
FROM passes JOIN alerted USING (message_key)
WHERE alerted.appended_at >= passed_at AND alerted.appended_at < passed_at + INTERVAL 10 MINUTES
GROUP BY message_key, passed_at
UNION ALL
SELECT partition_no, log_offset, message_key, appended_at, 0 FROM alerted WHERE message_key IS NULL
