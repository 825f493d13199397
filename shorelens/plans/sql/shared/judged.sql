SELECT path, label, probability, true_label
FROM winners JOIN image_reviews USING (path)
WHERE label IS NOT NULL AND true_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY path ORDER BY reviewed_at DESC, review_id DESC) = 1
