SELECT min_probability::INT AS min_probability,
    count(*) FILTER (true_label = 'speedboat') AS n_true, count(*) FILTER (true_label <> 'speedboat') AS n_false,
    n_real - n_true AS n_missed,
    n_true / nullif(n_true + n_false, 0) AS alert_precision, n_true / nullif(n_real, 0) AS alert_recall
FROM (SELECT count(*) AS n_real, unnest(range(0, 101, 5)) AS min_probability FROM judged WHERE true_label = 'speedboat')
LEFT JOIN judged ON label = 'speedboat' AND probability >= min_probability
GROUP BY min_probability, n_real
