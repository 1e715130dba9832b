-- Range, missing values and integrality of each numeric review column.
SELECT 'user_id' AS column_name, min(user_id)::DOUBLE AS min_value, max(user_id)::DOUBLE AS max_value,
       count(*) - count(user_id) AS missing, true AS integral FROM reviews
UNION ALL SELECT '_id', min(_id)::DOUBLE, max(_id)::DOUBLE, count(*) - count(_id), true FROM reviews
UNION ALL SELECT 'restaurant_id', min(restaurant_id)::DOUBLE, max(restaurant_id)::DOUBLE, count(*) - count(restaurant_id), true FROM reviews
UNION ALL SELECT 'menu_id', min(menu_id)::DOUBLE, max(menu_id)::DOUBLE, count(*) - count(menu_id), true FROM reviews
UNION ALL SELECT 'like_dislike', min(like_dislike)::DOUBLE, max(like_dislike)::DOUBLE, count(*) - count(like_dislike), true FROM reviews
