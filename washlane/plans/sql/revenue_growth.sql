-- Month-over-month growth since 2025-01-01, rounded to whole percents.
WITH p AS (
    SELECT DISTINCT payment_id, payment_date, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
), m AS (
    SELECT date_trunc('month', payment_date) AS month, CAST(sum(amount) AS HUGEINT) AS total FROM p GROUP BY 1
), l AS (
    SELECT month, total, lead(month) OVER (ORDER BY month) AS nm, lead(total) OVER (ORDER BY month) AS nt
    FROM m
), h AS (
    SELECT *, CASE WHEN total <> 0 AND nt IS NOT NULL
                   THEN sign(nt - total) * sign(total)
                        * ((200 * abs(nt - total) + abs(total)) // (2 * abs(total))) END AS pct
    FROM l WHERE nm IS NOT NULL
)
SELECT strftime(month, '%B') || ' vs ' || strftime(month + INTERVAL 1 MONTH, '%B %Y') AS month_of_month,
       CASE WHEN pct IS NOT NULL
            THEN regexp_replace(format('{:,.2f}', CAST(pct AS DOUBLE)), '^(-?)0\.', '\1.') || '%' END AS mom_rate
FROM h ORDER BY month
