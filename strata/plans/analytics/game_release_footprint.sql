-- Per known game with current release rows: rows, distinct platforms and regions,
-- earliest and latest dated release and the whole days between them.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT game AS game_id, count(*) AS release_rows,
       count(DISTINCT platform) AS platform_count, count(DISTINCT release_region) AS region_count,
       make_timestamp(min(date) * 1000000) AS first_release,
       make_timestamp(max(date) * 1000000) AS last_release,
       CAST(floor((max(date) - min(date)) / 86400) AS BIGINT) AS span_days
FROM rd WHERE game IN (SELECT id FROM g)
GROUP BY game
