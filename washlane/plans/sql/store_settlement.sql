WITH money AS (
    SELECT p.payment_id, any_value(p.amount)::HUGEINT AS amount, any_value(date_trunc('month', p.payment_date))::DATE AS month,
           (SELECT arg_min(struct_pack(s := s.store_id), s.subscription_id).s FROM subscription s WHERE s.payment_id = p.payment_id) AS home
    FROM payment p WHERE amount IS NOT NULL AND payment_date IS NOT NULL AND payment_id IN (SELECT payment_id FROM subscription)
    GROUP BY p.payment_id
),
wash AS (
    SELECT s.payment_id, v.store_id, count(DISTINCT v.visit_id) AS washes
    FROM visit v JOIN subscription s USING (subscription_id) GROUP BY s.payment_id, v.store_id
),
split AS (
    SELECT m.payment_id, m.month, w.store_id, w.washes,
           m.amount * w.washes // (SELECT sum(a.washes) FROM wash a WHERE a.payment_id = m.payment_id)::HUGEINT AS earned
    FROM money m JOIN wash w USING (payment_id)
),
entry AS (
    SELECT month, store_id, washes, 0::HUGEINT AS collected, earned FROM split
    UNION ALL
    SELECT month, home, 0, amount, amount - coalesce((SELECT sum(earned) FROM split WHERE split.payment_id = money.payment_id), 0) FROM money
)
SELECT month, store_id, sum(washes) AS washes, sum(collected) AS collected, sum(earned) AS earned, sum(earned) - sum(collected) AS balance
FROM entry GROUP BY month, store_id
