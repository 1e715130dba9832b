-- Users with at least one review, as stored.
SELECT u.user_id, u.lat, u.lng
FROM user_info u
WHERE u.user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
