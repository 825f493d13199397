SELECT camera_events.*, label, probability FROM camera_events JOIN winners ON path = source_file WHERE label IS NOT NULL
