-- Reviews, likes and dislikes per restaurant and UTC day of writing.
SELECT restaurant_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(*) AS reviews,
       count(*) FILTER (WHERE like_dislike = 1) AS likes,
       count(*) FILTER (WHERE like_dislike = 0) AS dislikes
FROM reviews
GROUP BY restaurant_id, CAST(timezone('UTC', created_at) AS DATE)
