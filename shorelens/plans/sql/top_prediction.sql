SELECT path, CASE WHEN label_id IS NULL THEN 'bad_scores' WHEN label IS NULL THEN 'no_label' ELSE 'ok' END AS status,
    label_id, label, probability
FROM recorded_scores LEFT JOIN winners USING (path)
