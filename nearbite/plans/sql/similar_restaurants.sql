WITH likes AS (
    SELECT DISTINCT user_id, restaurant_id FROM reviews
    WHERE user_id IS NOT NULL AND like_dislike = 1
), totals AS (
    SELECT restaurant_id, count(*) AS likers FROM likes GROUP BY restaurant_id
), pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS similar_restaurant_id, count(*) AS common_likers
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.restaurant_id <> b.restaurant_id
    GROUP BY ALL
), scored AS (
    SELECT p.*, p.common_likers / (t.likers + s.likers - p.common_likers) AS similarity
    FROM pairs p
    JOIN totals t ON t.restaurant_id = p.restaurant_id
    JOIN totals s ON s.restaurant_id = p.similar_restaurant_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id
                                 ORDER BY similarity DESC, similar_restaurant_id) AS rank
    FROM scored
)
SELECT restaurant_id, rank, similar_restaurant_id, common_likers, similarity
FROM ranked WHERE rank <= 10
