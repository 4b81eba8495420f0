-- Ten best-rated games per known platform among games with at least ten votes.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
pairs AS (SELECT DISTINCT g.id AS game_id, g.name AS game_name, g.total_rating, g.total_rating_count, x.platform_id
          FROM g, unnest(g.platforms) AS x(platform_id)
          WHERE g.total_rating IS NOT NULL AND g.total_rating_count >= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY platform_id ORDER BY total_rating DESC, total_rating_count DESC, game_id ASC) AS rank
           FROM pairs WHERE platform_id IN (SELECT id FROM p))
SELECT platform_id, CAST(rank AS BIGINT) AS rank, game_id, game_name, total_rating, total_rating_count
FROM ranked WHERE rank <= 10
