SELECT alert.partition_no, alert.log_offset, alert.message_key,
    count(*) FILTER (seen.appended_at >= alert.appended_at - INTERVAL 1 HOUR) AS n_last_hour,
    count(*) FILTER (seen.appended_at >= alert.appended_at - INTERVAL 24 HOURS) AS n_last_day,
    arg_max(predictionlabel, (seen.appended_at, seen.partition_no, seen.log_offset)) AS last_label,
    max(seen.appended_at) AS last_tracked_at
FROM alerted alert
LEFT JOIN tracked seen ON seen.message_key = alert.message_key AND seen.appended_at <= alert.appended_at
GROUP BY ALL
