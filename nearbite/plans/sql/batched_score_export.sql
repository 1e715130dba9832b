-- The exported files hold exactly the CF restaurant scores.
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
), varied AS (
  SELECT anchor_id, user_id, count(*) AS n_items, avg(rating) AS mean_rating
  FROM lm GROUP BY anchor_id, user_id HAVING min(rating) < max(rating)
), dev AS (
  SELECT l.anchor_id, l.user_id, l.restaurant_id, l.menu_id, l.rating - v.mean_rating AS d
  FROM lm l JOIN varied v ON v.anchor_id = l.anchor_id AND v.user_id = l.user_id
), norms AS (
  SELECT anchor_id, user_id, count(*) AS items, sqrt(sum(d * d)) AS norm
  FROM dev GROUP BY anchor_id, user_id
), dots AS (
  SELECT a.anchor_id, b.user_id, sum(a.d * b.d) AS dot, count(*) AS shared
  FROM dev a JOIN dev b
    ON b.anchor_id = a.anchor_id AND b.restaurant_id = a.restaurant_id AND b.menu_id = a.menu_id
  WHERE a.user_id = a.anchor_id
  GROUP BY a.anchor_id, b.user_id
), sim AS (
  SELECT na.anchor_id AS user_id, nv.user_id AS target_user_id,
         round(100 * coalesce(d.dot, 0) / (na.norm * nv.norm), 6) + 0.0 AS similarity,
         coalesce(d.shared, 0) AS shared_items, na.items AS anchor_items, nv.items AS target_items
  FROM norms na
  JOIN norms nv ON nv.anchor_id = na.anchor_id
  LEFT JOIN dots d ON d.anchor_id = nv.anchor_id AND d.user_id = nv.user_id
  WHERE na.user_id = na.anchor_id
), weighted AS (
  SELECT l.anchor_id, l.user_id, l.restaurant_id, l.menu_id, l.rating, s.similarity AS weight
  FROM lm l JOIN sim s ON s.user_id = l.anchor_id AND s.target_user_id = l.user_id
  WHERE s.similarity > 0
), cfm AS (
  SELECT anchor_id AS user_id, restaurant_id, menu_id, sum(rating * weight) / sum(weight) AS predict
  FROM weighted GROUP BY anchor_id, restaurant_id, menu_id
), cfr AS (
  SELECT user_id, restaurant_id, avg(predict) AS predict FROM cfm GROUP BY user_id, restaurant_id
)
SELECT user_id, restaurant_id, predict FROM cfr
