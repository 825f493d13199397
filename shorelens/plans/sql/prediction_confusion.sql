SELECT true_label, label AS predicted_label, count(*) AS n_images,
    count(*) / sum(count(*)) OVER (PARTITION BY true_label) AS share_of_true,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_predicted,
    avg(probability) AS mean_probability
FROM judged GROUP BY true_label, label
