-- Current records whose non-NULL reference names no known record.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
ic AS (SELECT * FROM involved_companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
c AS (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
mm AS (SELECT DISTINCT * FROM multiplayer_modes),
ar AS (SELECT DISTINCT * FROM age_ratings),
lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1)
SELECT DISTINCT * FROM (
  SELECT 'release_dates' AS child_table, 'game' AS child_column, id AS child_id, game AS missing_value FROM rd WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g)
  UNION ALL SELECT 'release_dates', 'platform', id, platform FROM rd WHERE platform IS NOT NULL AND platform NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'involved_companies', 'game', id, game FROM ic WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g)
  UNION ALL SELECT 'involved_companies', 'company', id, company FROM ic WHERE company IS NOT NULL AND company NOT IN (SELECT id FROM c)
  UNION ALL SELECT 'multiplayer_modes', 'platform', id, platform FROM mm WHERE platform IS NOT NULL AND platform NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'games', 'genres', g.id, x.v FROM g, unnest(g.genres) AS x(v) WHERE x.v IS NOT NULL AND x.v NOT IN (SELECT id FROM lk WHERE entity = 'genres')
  UNION ALL SELECT 'games', 'age_ratings', g.id, x.v FROM g, unnest(g.age_ratings) AS x(v) WHERE x.v IS NOT NULL AND x.v NOT IN (SELECT id FROM ar))
