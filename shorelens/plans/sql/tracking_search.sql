WITH hits AS (
    SELECT partition_no, log_offset, locationname, predictionlabel, probability, event_time,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - 41.2) / 2) ^ 2 + cos(radians(lat)) * cos(radians(41.2)) * sin(radians(lon + 33.6) / 2) ^ 2
        ))) AS distance_km
    FROM tracked
    WHERE predictionlabel IN ('trawler', 'ferry', 'sloop') AND probability >= 50 AND lat IS NOT NULL
        AND day BETWEEN DATE '2024-02-12' AND DATE '2024-02-25' AND distance_km <= 10
)
SELECT (row_number() OVER (ORDER BY event_time DESC, partition_no, log_offset))::INT AS rank_no, *,
    count(*) OVER () AS total_hits
FROM hits QUALIFY rank_no <= 100
