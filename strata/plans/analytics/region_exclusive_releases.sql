-- Known games whose release rows carry exactly one distinct region.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT game AS game_id, min(release_region) AS region_id, count(*) AS release_rows
FROM rd WHERE release_region IS NOT NULL AND game IN (SELECT id FROM g)
GROUP BY game HAVING count(DISTINCT release_region) = 1
