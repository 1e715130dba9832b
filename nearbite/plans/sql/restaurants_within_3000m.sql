-- Every active user against every restaurant, kept when strictly under 3000 m
-- on a sphere of radius 6,378,168 m.
WITH anchors AS (
  SELECT user_id, lat, lng FROM user_info
  WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
), pairs AS (
  SELECT a.user_id, r.restaurant_id,
         2 * 6378168.0 * asin(sqrt(least(1.0,
           pow(sin((radians(r.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(r.lat))
             * pow(sin((radians(r.lng) - radians(a.lng)) / 2), 2)))) AS distance_m
  FROM anchors a CROSS JOIN restaurant_info r
  WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
)
SELECT user_id, restaurant_id, distance_m FROM pairs WHERE distance_m < 3000
