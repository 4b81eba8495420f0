-- Release rows and distinct games per (year, platform), per year and overall.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
r AS (SELECT y, platform, game FROM rd WHERE y IS NOT NULL AND y > 0)
SELECT 'platform' AS level, y AS release_year, platform AS platform_id, count(*) AS release_rows, count(DISTINCT game) AS distinct_games FROM r GROUP BY y, platform
UNION ALL
SELECT 'year', y, NULL, count(*), count(DISTINCT game) FROM r GROUP BY y
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT game) FROM r
