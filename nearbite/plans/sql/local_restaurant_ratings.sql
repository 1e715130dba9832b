-- Per-rater restaurant means of valid rated reviews within 3 km of each active user.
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
)
SELECT n.user_id AS anchor_id, v.user_id, v.restaurant_id, avg(v.like_dislike) AS rating
FROM near_km n JOIN reviews v ON v.restaurant_id = n.restaurant_id
WHERE v.user_id IS NOT NULL AND v.menu_id IS NOT NULL AND v.menu_id <> -1 AND v.like_dislike IS NOT NULL
GROUP BY n.user_id, v.user_id, v.restaurant_id
