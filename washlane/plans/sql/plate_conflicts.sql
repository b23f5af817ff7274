-- Plates, upper-cased without white space, held by two or more vehicles.
SELECT upper(regexp_replace(license_plate, '\s+', '', 'g')) AS plate_key, count(*) AS vehicles,
       count(DISTINCT customer_id) AS owners, list_sort(list(vehicle_id)) AS vehicle_ids
FROM vehicle WHERE license_plate IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
