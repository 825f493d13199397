WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
found AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(range(len(words)), lambda place: {
        'place': place,
        'label': CASE WHEN words[place + 1] = 'cc' AND words[place + 2] = 'by' THEN 'cc-by'
                      ELSE CASE concat_ws(' ', words[place + 1], words[place + 2], words[place + 3])
                          WHEN 'general public license' THEN 'gpl'
                          WHEN 'all rights reserved' THEN 'reserved' END END
    }), lambda hit: hit.label IS NOT NULL) AS hits
    FROM texts
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word, hits[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(list_transform(hits, lambda hit: hit.label))), ','), '')
           AS base_labels
FROM found
