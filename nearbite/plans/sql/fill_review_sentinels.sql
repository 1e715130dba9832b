-- NULL user, menu and rating replaced by the column minimum minus one.
WITH m AS (SELECT min(user_id) AS u, min(menu_id) AS me, min(like_dislike) AS l FROM reviews)
SELECT _id, coalesce(user_id, m.u - 1) AS user_id, restaurant_id,
       coalesce(menu_id, m.me - 1) AS menu_id,
       CAST(coalesce(like_dislike, m.l - 1) AS INTEGER) AS like_dislike, content, created_at
FROM reviews CROSS JOIN m
