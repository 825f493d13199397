WITH deliveries AS (
    SELECT 'event_messages' AS topic, partition_no, log_offset, message_key FROM event_messages
    UNION ALL SELECT 'tracking_records', partition_no, log_offset, message_key FROM tracking_records
    UNION ALL SELECT 'alert_records', partition_no, log_offset, message_key FROM alert_records
), messages AS (
    SELECT *, count(*) AS n_copies, count(message_key) OVER (PARTITION BY topic, partition_no, message_key) AS n_key,
        log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS step
    FROM deliveries GROUP BY topic, partition_no, log_offset, message_key
)
SELECT topic, partition_no, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_messages,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) FILTER (step > 1) AS n_gaps, count(*) FILTER (message_key IS NULL) AS n_keyless,
    first(message_key ORDER BY n_key DESC, message_key) AS top_key, max(n_key) AS top_key_messages
FROM messages GROUP BY topic, partition_no
