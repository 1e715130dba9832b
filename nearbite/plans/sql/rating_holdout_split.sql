-- Menu ratings with the seeded hash split: held out when the first 8 hex
-- digits of md5('42:user:restaurant:menu') are divisible by 4.
WITH mr AS (
  SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id, avg(like_dislike) AS rating
  FROM reviews WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
  GROUP BY user_id, restaurant_id, coalesce(menu_id, -1)
)
SELECT user_id, restaurant_id, menu_id, rating,
       CAST(('0x' || substr(md5(concat_ws(':', 42, user_id, restaurant_id, menu_id)), 1, 8)) AS BIGINT) % 4 = 0 AS held_out
FROM mr
