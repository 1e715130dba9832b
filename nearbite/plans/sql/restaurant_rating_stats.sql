-- Review counts, like counts, like rate and distinct reviewers per restaurant.
SELECT restaurant_id,
       count(*) AS reviews,
       count(like_dislike) AS rated,
       count(*) FILTER (WHERE like_dislike = 1) AS likes,
       avg(like_dislike) AS like_rate,
       count(DISTINCT user_id) AS reviewers
FROM reviews
GROUP BY restaurant_id
