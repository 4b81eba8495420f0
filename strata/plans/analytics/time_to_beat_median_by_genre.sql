-- Exact median, min and max of normal play time in hours per known genre.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
ttb AS (SELECT * FROM game_time_to_beats QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
gg AS (SELECT DISTINCT g.id, x.genre_id FROM g, unnest(g.genres) AS x(genre_id)
       WHERE x.genre_id IN (SELECT id FROM lk WHERE entity = 'genres'))
SELECT gg.genre_id, count(*) AS n, median(ttb.normally) / 3600.0 AS median_hours,
       min(ttb.normally) / 3600.0 AS min_hours, max(ttb.normally) / 3600.0 AS max_hours
FROM ttb JOIN gg ON gg.id = ttb.game_id
WHERE ttb.normally IS NOT NULL
GROUP BY gg.genre_id
