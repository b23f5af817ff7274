-- Mean of monthly totals since 2025-03-01, labelled with the month after the last one present.
WITH p AS (
    SELECT DISTINCT payment_id, payment_date, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-03-01 00:00:00'
), m AS (
    SELECT date_trunc('month', payment_date) AS month, sum(amount) AS total FROM p GROUP BY 1
), a AS (
    SELECT max(month) AS lm, CAST(sum(total) AS HUGEINT) AS s, count(*) AS k FROM m
)
SELECT strftime(lm + INTERVAL 1 MONTH, '%B %Y') AS next_month,
       CASE WHEN k > 0 AND s IS NOT NULL
            THEN 'Rp ' || regexp_replace(format('{:,.2f}', sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100.0),
                                         '^(-?)0\.', '\1.') END AS price_prediction
FROM a
