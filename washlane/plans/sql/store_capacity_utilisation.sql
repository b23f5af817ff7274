-- Visits per store and hour over the washes that the store's open bays allow.
WITH busy AS (
    SELECT store_id, date_trunc('hour', visit_date) AS hour, count(DISTINCT visit_id) AS visits
    FROM visit WHERE store_id IS NOT NULL GROUP BY 1, 2
), able AS (
    SELECT *, coalesce((SELECT sum(washes_per_hour) FROM store_bay b WHERE b.store_id = busy.store_id AND opened_on <= hour::DATE
                        AND coalesce(closed_on > hour::DATE, true)), 0) AS capacity FROM busy
)
SELECT store_id, hour, visits, capacity, visits / nullif(capacity, 0) AS utilisation, CASE WHEN capacity > 0 THEN visits >= capacity END AS "full"
FROM able
