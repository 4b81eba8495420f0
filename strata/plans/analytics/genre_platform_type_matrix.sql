-- Distinct games per (known genre, platform type of a known platform).
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
gg AS (SELECT DISTINCT g.id, x.genre_id FROM g, unnest(g.genres) AS x(genre_id)
       WHERE x.genre_id IN (SELECT id FROM lk WHERE entity = 'genres')),
gp AS (SELECT DISTINCT g.id, p.platform_type AS platform_type_id
       FROM g, unnest(g.platforms) AS x(platform_id) JOIN p ON p.id = x.platform_id)
SELECT gg.genre_id, gp.platform_type_id, count(DISTINCT gg.id) AS games
FROM gg JOIN gp ON gg.id = gp.id
GROUP BY gg.genre_id, gp.platform_type_id
