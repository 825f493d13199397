WITH placed AS (
    SELECT *, lower(nfc_normalize(trim(location, ' '))) AS place
    FROM typed_events WHERE event_time IS NOT NULL AND place <> ''
), moves AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY camera_id ORDER BY event_time, event_id) AS moved
    FROM placed
), versions AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY camera_id ORDER BY event_time, event_id))::INT AS version_no
    FROM moves
)
SELECT camera_id, version_no, place, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY camera_id ORDER BY version_no) AS valid_to, count(*) AS n_events
FROM versions GROUP BY camera_id, version_no, place
