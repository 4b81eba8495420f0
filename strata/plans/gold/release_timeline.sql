-- Releases per (year, month, platform name, region name) of known games.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
r AS (SELECT id, name FROM lk WHERE entity = 'regions'),
x AS (
  SELECT rd.y, rd.m, p.name AS platform_name, r.name AS region_name, rd.game,
         g.total_rating, g.hypes, g.total_rating_count
  FROM rd JOIN g ON g.id = rd.game
  LEFT JOIN p ON p.id = rd.platform
  LEFT JOIN r ON r.id = rd.release_region
  WHERE rd.y IS NOT NULL AND rd.y > 0)
SELECT md5(coalesce(CAST(y AS VARCHAR), '') || '_' || coalesce(CAST(m AS VARCHAR), '') || '_'
           || coalesce(platform_name, '') || '_' || coalesce(region_name, '')) AS id,
       y AS release_year, m AS release_month, platform_name, region_name,
       count(DISTINCT game) AS games_released,
       CAST(round(CAST(CAST(avg(total_rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_total_rating,
       CAST(round(CAST(CAST(avg(hypes) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_hype,
       CAST(sum(total_rating_count) AS BIGINT) AS total_votes
FROM x
GROUP BY y, m, platform_name, region_name
