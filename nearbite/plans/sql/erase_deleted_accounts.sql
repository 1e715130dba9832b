WITH known AS (SELECT DISTINCT user_id FROM user_info)
SELECT 'reviews' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (FROM known)) AS erased
FROM reviews
UNION ALL
SELECT 'user_comp', count(*) FILTER (WHERE user_id IN (FROM known) AND target_user_id IN (FROM known)),
       count(*) FILTER (WHERE user_id NOT IN (FROM known) OR target_user_id NOT IN (FROM known))
FROM user_comp
UNION ALL
SELECT 'user_predict', count(*) FILTER (WHERE user_id IN (FROM known)),
       count(*) FILTER (WHERE user_id NOT IN (FROM known))
FROM user_predict
