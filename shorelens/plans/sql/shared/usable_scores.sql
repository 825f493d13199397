SELECT * FROM recorded_scores
WHERE len(scores) > 0 AND len(list_filter(scores, lambda score: score IS NULL OR isnan(score))) = 0
