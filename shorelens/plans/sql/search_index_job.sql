SELECT 'image-events-elasticsearch+' || partition_no || '+' || log_offset AS doc_id,
    locationname, predictionlabel, probability, lat, lon, event_time
FROM tracked
