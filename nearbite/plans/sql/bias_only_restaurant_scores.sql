-- Damped-bias scores of the restaurant candidates, fitted on all restaurant ratings.
WITH anchors AS (
  SELECT user_id, lat, lng FROM user_info
  WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
), near_km AS (
  SELECT user_id, restaurant_id FROM (
    SELECT a.user_id, r.restaurant_id,
           6371.0 * acos(greatest(-1.0, least(1.0,
             cos(radians(a.lat)) * cos(radians(r.lat)) * cos(radians(r.lng) - radians(a.lng))
             + sin(radians(a.lat)) * sin(radians(r.lat))))) AS distance_km
    FROM anchors a CROSS JOIN restaurant_info r
    WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
  ) p WHERE distance_km <= 3
), cand AS (
  SELECT n.user_id, n.restaurant_id FROM near_km n
  WHERE n.restaurant_id IN (SELECT restaurant_id FROM reviews WHERE user_id IS NOT NULL AND menu_id IS NOT NULL AND menu_id <> -1)
), rr AS (
  SELECT user_id, restaurant_id, avg(like_dislike) AS rating
  FROM reviews WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
  GROUP BY user_id, restaurant_id
), mu AS (SELECT avg(rating) AS m FROM rr
), bi AS (
  SELECT rr.restaurant_id, sum(rr.rating - mu.m) / (count(*) + 10) AS b
  FROM rr CROSS JOIN mu GROUP BY rr.restaurant_id
), bu AS (
  SELECT rr.user_id, sum(rr.rating - mu.m - bi.b) / (count(*) + 15) AS b
  FROM rr JOIN bi ON bi.restaurant_id = rr.restaurant_id CROSS JOIN mu GROUP BY rr.user_id
)
SELECT c.user_id, c.restaurant_id,
       least(1.0, greatest(0.0, mu.m + coalesce(bu.b, 0) + coalesce(bi.b, 0))) AS predict
FROM cand c CROSS JOIN mu
LEFT JOIN bu ON bu.user_id = c.user_id
LEFT JOIN bi ON bi.restaurant_id = c.restaurant_id
