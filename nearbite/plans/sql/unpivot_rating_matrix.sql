-- Rated cells of the menu-by-user matrix: the mean rating per menu and user.
SELECT restaurant_id, coalesce(menu_id, -1) AS menu_id, user_id,
       avg(like_dislike) AS rating
FROM reviews
WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL
GROUP BY user_id, restaurant_id, coalesce(menu_id, -1)
