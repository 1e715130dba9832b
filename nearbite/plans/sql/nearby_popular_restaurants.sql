-- Ten nearby restaurants with the best like rate per active user.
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
), stats AS (
  SELECT restaurant_id, avg(like_dislike) AS like_rate, count(like_dislike) AS rated
  FROM reviews GROUP BY restaurant_id HAVING count(like_dislike) > 0
), ranked AS (
  SELECT n.user_id, s.restaurant_id, s.like_rate, s.rated,
         row_number() OVER (PARTITION BY n.user_id ORDER BY s.like_rate DESC, s.rated DESC, s.restaurant_id) AS rank
  FROM near n JOIN stats s ON s.restaurant_id = n.restaurant_id
)
SELECT user_id, rank, restaurant_id, like_rate, rated FROM ranked WHERE rank <= 10
