-- Rows loaded per source table.
SELECT 'user_info' AS table_name, count(*) AS row_count FROM user_info
UNION ALL SELECT 'restaurant_info', count(*) FROM restaurant_info
UNION ALL SELECT 'menu_info', count(*) FROM menu_info
UNION ALL SELECT 'reviews', count(*) FROM reviews
