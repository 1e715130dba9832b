-- Smallest integer type holding each numeric review column.
WITH p AS (
  SELECT 'user_id' AS column_name, min(user_id)::DOUBLE AS lo, max(user_id)::DOUBLE AS hi, 'bigint' AS cur FROM reviews
  UNION ALL SELECT '_id', min(_id)::DOUBLE, max(_id)::DOUBLE, 'bigint' FROM reviews
  UNION ALL SELECT 'restaurant_id', min(restaurant_id)::DOUBLE, max(restaurant_id)::DOUBLE, 'bigint' FROM reviews
  UNION ALL SELECT 'menu_id', min(menu_id)::DOUBLE, max(menu_id)::DOUBLE, 'bigint' FROM reviews
  UNION ALL SELECT 'like_dislike', min(like_dislike)::DOUBLE, max(like_dislike)::DOUBLE, 'int' FROM reviews
)
SELECT column_name,
       CASE WHEN lo IS NULL THEN cur
            WHEN lo >= -128 AND hi <= 127 THEN 'tinyint'
            WHEN lo >= -32768 AND hi <= 32767 THEN 'smallint'
            WHEN lo >= -2147483648 AND hi <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM p
