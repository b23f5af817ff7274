-- Revenue per month since 2025-01-01 (repeated payments once), labelled and ordered by month.
WITH p AS (
    SELECT DISTINCT payment_id, payment_date, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
), m AS (
    SELECT date_trunc('month', payment_date) AS month, sum(amount) AS total FROM p GROUP BY 1
)
SELECT strftime(month, '%B %Y') AS month_year,
       CASE WHEN total IS NOT NULL
            THEN 'Rp ' || regexp_replace(format('{:,.2f}', CAST(total AS DOUBLE)), '^(-?)0\.', '\1.') END
           AS total_revenue
FROM m ORDER BY month
