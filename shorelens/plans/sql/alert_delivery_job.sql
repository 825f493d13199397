SELECT partition_no, log_offset, message_key, if(is_sent, 'sent', 'rejected') AS status,
    if(is_sent, row_number() OVER (PARTITION BY partition_no, is_sent ORDER BY log_offset), NULL) AS send_no,
    photo_message.caption, photo_message.photo.name AS photo_name,
    if(is_sent, octet_length(contents), NULL) AS photo_bytes, if(is_sent, sha256(contents), NULL) AS photo_sha256
FROM (SELECT *, coalesce(message_type = 'PHOTO' AND octet_length(contents) > 0, false) AS is_sent FROM alerted)
