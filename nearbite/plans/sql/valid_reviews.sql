-- Reviews by a known reviewer of a known menu.
SELECT _id, user_id, restaurant_id, menu_id, like_dislike, content, created_at
FROM reviews
WHERE user_id IS NOT NULL AND menu_id IS NOT NULL AND menu_id <> -1
