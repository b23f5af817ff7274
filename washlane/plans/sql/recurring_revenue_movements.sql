-- Every customer in every month, with and without value, compared with the month before.
WITH worth AS (
    SELECT customer_id, date_trunc('month', start_date)::DATE AS month, sum(price) AS v FROM subscription JOIN service_plan USING (plan_id)
    WHERE customer_id IS NOT NULL AND price > 0 GROUP BY 1, 2
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM worth
), grid AS (
    SELECT month, customer_id, coalesce(v, 0) AS v, coalesce(lag(v) OVER w, 0) AS p,
           coalesce(sum(v) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
    FROM months CROSS JOIN (SELECT DISTINCT customer_id FROM worth) LEFT JOIN worth USING (month, customer_id)
    WINDOW w AS (PARTITION BY customer_id ORDER BY month)
)
SELECT month, sum(p) AS opening, coalesce(sum(v) FILTER (ever = 0), 0) AS new_business, coalesce(sum(v) FILTER (ever > 0 AND p = 0), 0) AS reactivated,
       coalesce(sum(v - p) FILTER (p > 0 AND v > p), 0) AS expansion, coalesce(sum(p - v) FILTER (v > 0 AND v < p), 0) AS contraction,
       coalesce(sum(p) FILTER (v = 0), 0) AS churned, sum(v) AS closing
FROM grid GROUP BY month
