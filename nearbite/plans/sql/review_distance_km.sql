-- Law-of-cosines kilometres from the reviewer's home to the reviewed restaurant.
SELECT v._id, v.user_id, v.restaurant_id,
       6371.0 * acos(greatest(-1.0, least(1.0,
         cos(radians(u.lat)) * cos(radians(r.lat)) * cos(radians(r.lng) - radians(u.lng))
         + sin(radians(u.lat)) * sin(radians(r.lat))))) AS distance_km
FROM reviews v
JOIN user_info u ON u.user_id = v.user_id
JOIN restaurant_info r ON r.restaurant_id = v.restaurant_id
WHERE u.lat IS NOT NULL AND u.lng IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
