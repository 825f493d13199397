SELECT locationname, predictionlabel, n_records, n_records / n_location AS local_share,
    n_label / n_all AS overall_share, local_share / overall_share AS lift
FROM (
    SELECT locationname, predictionlabel, count(*) AS n_records, sum(count(*)) OVER () AS n_all,
        sum(count(*)) OVER (PARTITION BY locationname) AS n_location,
        sum(count(*)) OVER (PARTITION BY predictionlabel) AS n_label
    FROM tracked GROUP BY locationname, predictionlabel
)
WHERE n_records >= 5 AND n_records * n_all >= 2 * n_location * n_label
