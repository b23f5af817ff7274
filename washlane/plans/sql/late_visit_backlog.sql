-- The first delivery of each visit decides its month of arrival and its delay.
WITH arrived AS (
    SELECT visit_id, any_value(store_id) AS store_id, min(received_on) AS came, any_value(visit_date)::DATE AS day
    FROM visit_delivery GROUP BY visit_id
)
SELECT store_id, date_trunc('month', came)::DATE AS month, count(*) AS visits, count(*) FILTER (came - day > 7) AS late_visits,
       avg((came - day > 7)::INT) AS late_share, max(came - day) AS longest_delay
FROM arrived GROUP BY 1, 2
