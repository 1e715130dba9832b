-- The streamed restaurant ratings end equal to the batch restaurant ratings.
SELECT user_id, restaurant_id, avg(like_dislike) AS rating
FROM reviews
WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
GROUP BY user_id, restaurant_id
