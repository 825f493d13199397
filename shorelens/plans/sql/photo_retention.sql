SELECT path, modified_at, octet_length(content) AS size_bytes,
       (SELECT max(received_at) FROM camera_events WHERE source_file = path) AS last_named_at
FROM image_files
WHERE path NOT IN (SELECT source_file FROM classified WHERE label = 'speedboat')
  AND path NOT IN (SELECT path FROM image_reviews)
  AND path NOT IN (
      SELECT source_file
      FROM camera_events JOIN incident_cases USING (camera_id)
      WHERE closed_at IS NULL AND received_at >= covers_from AND (covers_until IS NULL OR received_at <= covers_until)
  )
