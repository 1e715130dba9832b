-- The streamed validation ends with the same rows as the batch validation.
WITH j AS (
  SELECT v._id, v.user_id, v.restaurant_id, v.menu_id, v.like_dislike,
         u.user_id IS NOT NULL AS user_found,
         r.restaurant_id IS NOT NULL AS rest_found,
         m.menu_id IS NOT NULL AS menu_found,
         m.restaurant_id AS menu_rest
  FROM reviews v
  LEFT JOIN user_info u ON u.user_id = v.user_id
  LEFT JOIN restaurant_info r ON r.restaurant_id = v.restaurant_id
  LEFT JOIN menu_info m ON m.menu_id = v.menu_id
)
SELECT _id, 'anonymous' AS reason FROM j WHERE user_id IS NULL
UNION ALL SELECT _id, 'unknown_user' FROM j WHERE user_id IS NOT NULL AND NOT user_found
UNION ALL SELECT _id, 'unknown_menu' FROM j WHERE menu_id IS NULL OR menu_id = -1
UNION ALL SELECT _id, 'menu_not_found' FROM j WHERE menu_id IS NOT NULL AND menu_id <> -1 AND NOT menu_found
UNION ALL SELECT _id, 'menu_of_other_restaurant' FROM j WHERE menu_found AND menu_rest <> restaurant_id
UNION ALL SELECT _id, 'no_rating' FROM j WHERE like_dislike IS NULL
UNION ALL SELECT _id, 'rating_out_of_range' FROM j WHERE like_dislike IS NOT NULL AND like_dislike NOT IN (0, 1)
UNION ALL SELECT _id, 'unknown_restaurant' FROM j WHERE NOT rest_found
