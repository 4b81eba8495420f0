WITH current_games AS (
    SELECT id, first_release_date AS launch
    FROM games
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
near AS (
    SELECT m.game_id, m.popularity_type, m.value, m.calculated_at < g.launch AS early
    FROM (SELECT DISTINCT * FROM popularity_primitives) m
    JOIN current_games g ON g.id = m.game_id
    WHERE m.calculated_at BETWEEN g.launch - 90 * 86400 AND g.launch + 90 * 86400 - 1
)
SELECT game_id, popularity_type,
       count(*) FILTER (early) AS before_count,
       count(*) FILTER (NOT early) AS after_count,
       avg(value) FILTER (early) AS before_mean,
       avg(value) FILTER (NOT early) AS after_mean,
       CASE WHEN before_mean <> 0 THEN after_mean / before_mean END AS change
FROM near
GROUP BY game_id, popularity_type
