SELECT predictionlabel, band_start::INT AS band_start,
    count(*) FILTER (probability >= band_start AND is_below_end) AS n_records,
    count(*) FILTER (is_below_end) / count(*) AS cumulative_share
FROM (
    SELECT *, probability < band_start + 10 OR band_start = 90 AS is_below_end
    FROM (SELECT *, unnest(range(0, 100, 10)) AS band_start FROM tracked WHERE probability BETWEEN 0 AND 100)
)
GROUP BY predictionlabel, band_start
