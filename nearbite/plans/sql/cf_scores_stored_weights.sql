-- CF restaurant scores weighted by the stored similarity table.
WITH anchors AS (
  SELECT user_id, lat, lng FROM user_info
  WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
), near AS (
  SELECT user_id, restaurant_id FROM (
    SELECT a.user_id, r.restaurant_id,
           2 * 6378168.0 * asin(sqrt(least(1.0,
             pow(sin((radians(r.lat) - radians(a.lat)) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(r.lat))
               * pow(sin((radians(r.lng) - radians(a.lng)) / 2), 2)))) AS distance_m
    FROM anchors a CROSS JOIN restaurant_info r
    WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
  ) p WHERE distance_m < 3000
), mr AS (
  SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id, avg(like_dislike) AS rating
  FROM reviews WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
  GROUP BY user_id, restaurant_id, coalesce(menu_id, -1)
), lm AS (
  SELECT n.user_id AS anchor_id, m.user_id, m.restaurant_id, m.menu_id, m.rating
  FROM near n JOIN mr m ON m.restaurant_id = n.restaurant_id
), weighted AS (
  SELECT l.anchor_id, l.user_id, l.restaurant_id, l.menu_id, l.rating, u.similarity AS weight
  FROM lm l JOIN user_comp u ON u.user_id = l.anchor_id AND u.target_user_id = l.user_id
  WHERE u.similarity IS NOT NULL AND u.similarity > 0
), cfm AS (
  SELECT anchor_id AS user_id, restaurant_id, menu_id, sum(rating * weight) / sum(weight) AS predict
  FROM weighted GROUP BY anchor_id, restaurant_id, menu_id
)
SELECT user_id, restaurant_id, avg(predict) AS predict FROM cfm GROUP BY user_id, restaurant_id
