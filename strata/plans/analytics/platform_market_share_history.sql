WITH years AS (
    SELECT unnest(range(min(year(to_timestamp(updated_at))), max(year(to_timestamp(updated_at))) + 1)) AS year
    FROM games
),
known AS (
    SELECT y.year, g.id, g.platforms, g.rating, g.aggregated_rating
    FROM years y JOIN games g ON year(to_timestamp(g.updated_at)) <= y.year
    QUALIFY row_number() OVER (PARTITION BY y.year, g.id ORDER BY g.updated_at DESC) = 1
),
pairs AS (SELECT year, id, rating, aggregated_rating, unnest(platforms) AS platform FROM known),
current_platforms AS (
    SELECT id, name FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT y.year, p.id AS platform_id, p.name AS platform_name, count(DISTINCT k.id) AS total_games,
       avg(k.rating) AS avg_user_rating, avg(k.aggregated_rating) AS avg_critic_rating
FROM years y CROSS JOIN current_platforms p
LEFT JOIN pairs k ON k.year = y.year AND k.platform = p.id
GROUP BY ALL
