SELECT model_name, (generate_subscripts(lines, 1) - 1)::INT AS label_id, unnest(lines) AS label
FROM (
    SELECT model_name, regexp_split_to_array(regexp_replace(label_text, '\r?\n$', ''), '\r?\n') AS lines
    FROM classifier_models WHERE label_text <> ''
)
