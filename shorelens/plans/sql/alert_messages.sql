SELECT event_id, camera_id AS message_key, 'PHOTO' AS message_type,
    {
        caption: 'This ' || label || ' has been detected by the camera installed in '
            || location || ' at ' || timestamp,
        photo: {name: label, contents: content}
    } AS photo_message
FROM classified JOIN image_files ON path = source_file
WHERE label = 'speedboat' AND content IS NOT NULL
