WITH daily AS (SELECT locationname, day, count(*) AS n_records FROM tracked WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, 7 * n_records / n_previous_week AS ratio
FROM (
    SELECT today.*, sum(earlier.n_records)::BIGINT AS n_previous_week
    FROM daily today JOIN daily earlier
        ON earlier.locationname = today.locationname AND earlier.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY ALL
)
WHERE n_records >= 10 AND 7 * n_records > 3 * n_previous_week
