-- Store-days holding more than one ten-thousandth of all distinct visits (exact counts).
WITH c AS (
    SELECT store_id, CAST(visit_date AS DATE) AS day, count(DISTINCT visit_id) AS visits
    FROM visit WHERE store_id IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, day, visits FROM c WHERE visits > (SELECT sum(visits) FROM c) / 10000.0
