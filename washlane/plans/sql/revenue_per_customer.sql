-- Revenue over distinct paying customers per month since 2025-01-01.
WITH p AS (
    SELECT DISTINCT payment_id, payment_date, customer_id, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
), m AS (
    SELECT date_trunc('month', payment_date) AS month, CAST(sum(amount) AS HUGEINT) AS s,
           count(DISTINCT customer_id) AS k
    FROM p GROUP BY 1
)
SELECT strftime(month, '%B %Y') AS month_year,
       CASE WHEN k > 0 AND s IS NOT NULL
            THEN 'Rp ' || regexp_replace(format('{:,.2f}', sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100.0),
                                         '^(-?)0\.', '\1.') END AS average_revenue_per_customer
FROM m
