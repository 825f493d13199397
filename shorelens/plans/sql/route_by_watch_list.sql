SELECT event_id, camera_id AS message_key, label, probability, label = 'speedboat' AS suspicious,
    if(label IN ('speedboat', 'water scooter', 'tender'), 'alert', 'tracking') AS route
FROM classified
