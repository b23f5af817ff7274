-- Owners of actively subscribed vehicles, per plate, last washed before 2025-05-12 or never.
WITH av AS (
    SELECT vehicle_id, customer_id, license_plate FROM vehicle
    WHERE vehicle_id IN (SELECT vehicle_id FROM subscription WHERE is_active = 1)
      AND customer_id IN (SELECT customer_id FROM wash_customer)
), lv AS (
    SELECT vehicle_id, max(visit_date) AS last_visit FROM visit GROUP BY vehicle_id
), pp AS (
    SELECT av.customer_id, av.license_plate, max(lv.last_visit) AS last_visit_date
    FROM av LEFT JOIN lv ON lv.vehicle_id = av.vehicle_id
    GROUP BY 1, 2
)
SELECT pp.customer_id,
       coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS full_name,
       c.email AS customer_email, c.phone_number AS customer_phone,
       pp.license_plate AS vehicle_plate, pp.last_visit_date
FROM pp JOIN wash_customer c ON c.customer_id = pp.customer_id
WHERE pp.last_visit_date IS NULL OR pp.last_visit_date < TIMESTAMP '2025-05-12 00:00:00'
ORDER BY pp.last_visit_date DESC NULLS LAST
