-- Every active user against every restaurant, kept when at most 3 km apart by
-- the law of cosines with radius 6,371 km.
WITH anchors AS (
  SELECT user_id, lat, lng FROM user_info
  WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
), pairs AS (
  SELECT a.user_id, r.restaurant_id,
         6371.0 * acos(greatest(-1.0, least(1.0,
           cos(radians(a.lat)) * cos(radians(r.lat)) * cos(radians(r.lng) - radians(a.lng))
           + sin(radians(a.lat)) * sin(radians(r.lat))))) AS distance_km
  FROM anchors a CROSS JOIN restaurant_info r
  WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
)
SELECT user_id, restaurant_id, distance_km FROM pairs WHERE distance_km <= 3
