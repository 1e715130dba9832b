-- Mean rating per user, restaurant and menu; a NULL menu is the unknown menu -1.
SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id,
       avg(like_dislike) AS rating
FROM reviews
WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
GROUP BY user_id, restaurant_id, coalesce(menu_id, -1)
