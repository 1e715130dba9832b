WITH marked AS (
    SELECT _id, min(_id) OVER (PARTITION BY user_id, restaurant_id, menu_id, like_dislike, content, created_at)
        AS kept_id
    FROM reviews
)
SELECT _id, kept_id FROM marked WHERE _id > kept_id
