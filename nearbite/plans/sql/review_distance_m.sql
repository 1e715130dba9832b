-- Great-circle metres from the reviewer's home to the reviewed restaurant.
SELECT v._id, v.user_id, v.restaurant_id,
       2 * 6378168.0 * asin(sqrt(least(1.0,
         pow(sin((radians(r.lat) - radians(u.lat)) / 2), 2)
         + cos(radians(u.lat)) * cos(radians(r.lat))
           * pow(sin((radians(r.lng) - radians(u.lng)) / 2), 2)))) AS distance_m
FROM reviews v
JOIN user_info u ON u.user_id = v.user_id
JOIN restaurant_info r ON r.restaurant_id = v.restaurant_id
WHERE u.lat IS NOT NULL AND u.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
