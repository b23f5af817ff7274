-- One row per row and text column longer than its declared length (characters).
SELECT 'province' AS table_name, 'province_province_name_length' AS constraint_name, province_id AS row_key FROM province WHERE length(province_name) > 50
UNION ALL
SELECT 'city' AS table_name, 'city_city_name_length' AS constraint_name, city_id AS row_key FROM city WHERE length(city_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_first_name_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(first_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_last_name_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(last_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_address_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(address) > 255
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_gender_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(gender) > 1
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_phone_number_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(phone_number) > 20
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_email_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(email) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_password_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(password) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_picture_url_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(picture_url) > 100
UNION ALL
SELECT 'vehicle_brand' AS table_name, 'vehicle_brand_vehicle_brand_name_length' AS constraint_name, vehicle_brand_id AS row_key FROM vehicle_brand WHERE length(vehicle_brand_name) > 50
UNION ALL
SELECT 'vehicle_type' AS table_name, 'vehicle_type_vehicle_type_length' AS constraint_name, vehicle_type_id AS row_key FROM vehicle_type WHERE length(vehicle_type) > 50
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_license_plate_length' AS constraint_name, vehicle_id AS row_key FROM vehicle WHERE length(license_plate) > 10
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_color_length' AS constraint_name, vehicle_id AS row_key FROM vehicle WHERE length(color) > 20
UNION ALL
SELECT 'store' AS table_name, 'store_address_length' AS constraint_name, store_id AS row_key FROM store WHERE length(address) > 255
UNION ALL
SELECT 'service_plan' AS table_name, 'service_plan_plan_name_length' AS constraint_name, plan_id AS row_key FROM service_plan WHERE length(plan_name) > 50
UNION ALL
SELECT 'service_plan' AS table_name, 'service_plan_description_length' AS constraint_name, plan_id AS row_key FROM service_plan WHERE length(description) > 255
UNION ALL
SELECT 'payment_method' AS table_name, 'payment_method_payment_method_length' AS constraint_name, payment_method_id AS row_key FROM payment_method WHERE length(payment_method) > 50
UNION ALL
SELECT 'visit' AS table_name, 'visit_notes_length' AS constraint_name, visit_id AS row_key FROM visit WHERE length(notes) > 255
UNION ALL
SELECT 'visit' AS table_name, 'visit_feedback_length' AS constraint_name, visit_id AS row_key FROM visit WHERE length(feedback) > 255
