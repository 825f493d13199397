WITH steps AS (
    SELECT *, least(floor((lon + 180) / 360 * 262144), 262143)::BIGINT AS east,
        least(floor((lat + 90) / 180 * 262144), 262143)::BIGINT AS north
    FROM tracked WHERE lat IS NOT NULL
), codes AS (
    SELECT *,
        list_sum([((if(i % 2 = 0, east, north) >> (17 - i // 2)) & 1) << (34 - i) FOR i IN range(35)])::BIGINT AS code
    FROM steps
), cells AS (
    SELECT *, unnest([3, 5, 7]) AS zoom,
        array_to_string(
            ['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> (30 - 5 * i)) & 31) + 1] FOR i IN range(7)], '') AS finest
    FROM codes
), ranked AS (
    SELECT *, left(finest, zoom) AS geohash, count(*) OVER (PARTITION BY geohash, predictionlabel) AS n_label FROM cells
)
SELECT geohash, zoom, count(*) AS n_records, avg(lat) AS centre_lat, avg(lon) AS centre_lon,
    first(predictionlabel ORDER BY n_label DESC, predictionlabel) AS top_label
FROM ranked GROUP BY geohash, zoom
