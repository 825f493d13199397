WITH ranked AS (
    SELECT locationname, predictionlabel, count(*) AS n, sum(count(*)) OVER (PARTITION BY locationname) AS total,
        row_number() OVER (PARTITION BY locationname ORDER BY count(*) DESC, predictionlabel) AS place
    FROM tracked GROUP BY locationname, predictionlabel
)
SELECT locationname, place::INT AS rank_no, predictionlabel, n AS n_records, n / total AS share
FROM ranked WHERE place <= 3
UNION ALL
SELECT locationname, 4, NULL, sum(n)::BIGINT, sum(n) / total FROM ranked WHERE place > 3 GROUP BY locationname, total
