-- Yearly new games per known genre and growth against the previous year.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
per_year AS (
  SELECT x.genre_id, CAST(year(make_timestamp(g.first_release_date * 1000000)) AS BIGINT) AS year,
         count(DISTINCT g.id) AS games
  FROM g, unnest(g.genres) AS x(genre_id)
  WHERE g.first_release_date IS NOT NULL
    AND x.genre_id IN (SELECT id FROM lk WHERE entity = 'genres')
  GROUP BY 1, 2)
SELECT a.genre_id, a.year, a.games, CAST(coalesce(b.games, 0) AS BIGINT) AS prev_games,
       CASE WHEN b.games > 0 THEN CAST(round(CAST(CAST((a.games - b.games) / b.games AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS growth
FROM per_year a LEFT JOIN per_year b ON b.genre_id = a.genre_id AND b.year = a.year - 1
