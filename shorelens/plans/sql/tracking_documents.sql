SELECT event_id, camera_id AS message_key, location AS locationname, latitude || ',' || longitude AS latitudelongitude,
    timestamp, label AS predictionlabel, probability
FROM classified WHERE label <> 'speedboat'
