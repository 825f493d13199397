-- The first maximum of each usable vector, and its name if it has one.
SELECT path, best.label_id, label, probability
FROM (
    SELECT path, (list_position(scores, list_max(scores)) - 1)::INT AS label_id,
        list_max(scores) * 100::FLOAT AS probability
    FROM usable_scores
) best LEFT JOIN vocabularies ON model_name = 'current' AND vocabularies.label_id = best.label_id
