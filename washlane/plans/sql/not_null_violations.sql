-- One row per row and required column holding NULL.
SELECT 'province' AS table_name, 'province_province_name_not_null' AS constraint_name, province_id AS row_key FROM province WHERE province_name IS NULL
UNION ALL SELECT 'city', 'city_city_name_not_null', city_id FROM city WHERE city_name IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_address_not_null', customer_id FROM wash_customer WHERE address IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_gender_not_null', customer_id FROM wash_customer WHERE gender IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_date_of_birth_not_null', customer_id FROM wash_customer WHERE date_of_birth IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_phone_number_not_null', customer_id FROM wash_customer WHERE phone_number IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_email_not_null', customer_id FROM wash_customer WHERE email IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_password_not_null', customer_id FROM wash_customer WHERE password IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_picture_url_not_null', customer_id FROM wash_customer WHERE picture_url IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_created_date_not_null', customer_id FROM wash_customer WHERE created_date IS NULL
UNION ALL SELECT 'vehicle_brand', 'vehicle_brand_vehicle_brand_name_not_null', vehicle_brand_id FROM vehicle_brand WHERE vehicle_brand_name IS NULL
UNION ALL SELECT 'vehicle', 'vehicle_license_plate_not_null', vehicle_id FROM vehicle WHERE license_plate IS NULL
UNION ALL SELECT 'vehicle', 'vehicle_color_not_null', vehicle_id FROM vehicle WHERE color IS NULL
UNION ALL SELECT 'store', 'store_address_not_null', store_id FROM store WHERE address IS NULL
UNION ALL SELECT 'service_plan', 'service_plan_max_visit_per_month_not_null', plan_id FROM service_plan WHERE max_visit_per_month IS NULL
UNION ALL SELECT 'service_plan', 'service_plan_description_not_null', plan_id FROM service_plan WHERE description IS NULL
UNION ALL SELECT 'payment_method', 'payment_method_payment_method_not_null', payment_method_id FROM payment_method WHERE payment_method IS NULL
UNION ALL SELECT 'subscription', 'subscription_start_date_not_null', subscription_id FROM subscription WHERE start_date IS NULL
UNION ALL SELECT 'subscription', 'subscription_end_date_not_null', subscription_id FROM subscription WHERE end_date IS NULL
UNION ALL SELECT 'subscription', 'subscription_is_active_not_null', subscription_id FROM subscription WHERE is_active IS NULL
UNION ALL SELECT 'visit', 'visit_visit_date_not_null', visit_id FROM visit WHERE visit_date IS NULL
UNION ALL SELECT 'visit', 'visit_rating_not_null', visit_id FROM visit WHERE rating IS NULL
UNION ALL SELECT 'visit', 'visit_feedback_not_null', visit_id FROM visit WHERE feedback IS NULL
