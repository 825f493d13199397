SELECT path, (row_number() OVER (PARTITION BY path ORDER BY score DESC, entry.label_id))::INT AS rank_no,
    entry.label_id, label, score * 100::FLOAT AS probability
FROM (
    SELECT path, (generate_subscripts(scores, 1) - 1)::INT AS label_id, unnest(scores) AS score FROM usable_scores
) entry
LEFT JOIN vocabularies ON model_name = 'current' AND vocabularies.label_id = entry.label_id
QUALIFY rank_no <= 5
