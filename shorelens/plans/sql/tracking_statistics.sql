SELECT
    coalesce(nullif(concat_ws('+',
        if(grouping(label) = 0, 'label', NULL), if(grouping(location) = 0, 'location', NULL),
        if(grouping(day) = 0, 'day', NULL), if(grouping(cell_lat) = 0, 'cell', NULL)), ''), 'all') AS dims,
    label, location, day, cell_lat, cell_lon, count(*) AS n_records,
    min(probability) AS min_probability, avg(probability) AS mean_probability, max(probability) AS max_probability
FROM (
    SELECT predictionlabel AS label, locationname AS location, day, probability,
        floor(4 * lat)::INT AS cell_lat, floor(4 * lon)::INT AS cell_lon
    FROM tracked
)
GROUP BY CUBE (label, location, day, (cell_lat, cell_lon))
HAVING count(*) > 0
