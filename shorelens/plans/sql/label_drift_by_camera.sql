WITH periods AS (
    SELECT *, message_key AS camera_id, appended_at < TIMESTAMPTZ '2024-02-26 00:00:00+00' AS is_before FROM tracked
), cameras AS (
    SELECT camera_id, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after,
        avg(probability) FILTER (is_before) AS mean_before, avg(probability) FILTER (NOT is_before) AS mean_after
    FROM periods GROUP BY camera_id HAVING n_before > 0 AND n_after > 0
), mixes AS (
    SELECT camera_id, predictionlabel, count(*) FILTER (is_before) AS earlier, count(*) FILTER (NOT is_before) AS later
    FROM periods GROUP BY camera_id, predictionlabel
)
SELECT camera_id, n_before, n_after, sum(abs(later / n_after - earlier / n_before)) / 2 AS drift,
    first(predictionlabel ORDER BY later * n_before - earlier * n_after DESC, predictionlabel) AS rising_label,
    mean_before, mean_after
FROM cameras JOIN mixes USING (camera_id) GROUP BY camera_id, n_before, n_after, mean_before, mean_after
