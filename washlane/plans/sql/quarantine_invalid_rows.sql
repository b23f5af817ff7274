-- Clean or quarantined status of each visit with the reasons, in a fixed order.
WITH v AS (SELECT DISTINCT * FROM visit), r AS (
    SELECT visit_id, list_filter([
        CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating' END,
        CASE WHEN feedback IS NULL OR length(feedback) > 255 THEN 'feedback' END,
        CASE WHEN length(notes) > 255 THEN 'notes' END,
        CASE WHEN subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscription WHERE subscription_id IS NOT NULL) THEN 'subscription' END,
        CASE WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle WHERE vehicle_id IS NOT NULL) THEN 'vehicle' END,
        CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL) THEN 'store' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM v
)
SELECT visit_id, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons FROM r
