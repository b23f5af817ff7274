-- what each payment has earned by the end of each month, counted day by day
WITH paid AS (SELECT DISTINCT payment_id, CAST(amount AS HUGEINT) AS amount, CAST(date_trunc('month', payment_date) AS DATE) AS month
              FROM payment WHERE amount IS NOT NULL AND payment_date IS NOT NULL),
served AS (SELECT payment_id, unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS day FROM subscription WHERE payment_id IN (SELECT payment_id FROM paid)),
bounds AS (SELECT min(m) AS a, max(m) AS b FROM (SELECT month AS m FROM paid UNION ALL SELECT CAST(date_trunc('month', day) AS DATE) FROM served)),
calendar AS (SELECT CAST(unnest(range(a, b + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
monthly AS (SELECT payment_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days FROM served GROUP BY ALL),
so_far AS (SELECT payment_id, month, sum(days) OVER (PARTITION BY payment_id ORDER BY month) AS upto,
                  sum(days) OVER (PARTITION BY payment_id) AS whole, days FROM monthly),
earned AS (SELECT s.month, CAST(amount * upto // whole - amount * (upto - days) // whole AS HUGEINT) AS earned FROM so_far s JOIN paid USING (payment_id)
           UNION ALL SELECT month, amount FROM paid WHERE payment_id NOT IN (SELECT payment_id FROM served)),
flow AS (SELECT month, coalesce((SELECT sum(amount) FROM paid p WHERE p.month = c.month), 0) AS received,
                coalesce((SELECT sum(earned) FROM earned e WHERE e.month = c.month), 0) AS earned FROM calendar c)
SELECT month, received, earned, sum(received - earned) OVER (ORDER BY month) AS deferred FROM flow
