-- Per landing table: delivered rows, exact duplicates, superseded versions, current rows, orphans.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_pp AS (SELECT * FROM popularity_primitives QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_ls AS (SELECT * FROM language_supports QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_ic AS (SELECT * FROM involved_companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_c AS (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_t AS (SELECT * FROM game_time_to_beats QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_mm AS (SELECT DISTINCT * FROM multiplayer_modes),
cur_ar AS (SELECT DISTINCT * FROM age_ratings),
cur_f AS (SELECT * FROM franchises QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cur_lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
stats AS (
  SELECT 'games' AS t, (SELECT count(*) FROM games) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM games)) AS d, (SELECT count(*) FROM g) AS c, NULL AS o
  UNION ALL SELECT 'release_dates', (SELECT count(*) FROM release_dates), (SELECT count(*) FROM (SELECT DISTINCT * FROM release_dates)), (SELECT count(*) FROM cur_rd), (SELECT count(*) FROM cur_rd WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'popularity_primitives', (SELECT count(*) FROM popularity_primitives), (SELECT count(*) FROM (SELECT DISTINCT * FROM popularity_primitives)), (SELECT count(*) FROM cur_pp), (SELECT count(*) FROM cur_pp WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'language_supports', (SELECT count(*) FROM language_supports), (SELECT count(*) FROM (SELECT DISTINCT * FROM language_supports)), (SELECT count(*) FROM cur_ls), (SELECT count(*) FROM cur_ls WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'involved_companies', (SELECT count(*) FROM involved_companies), (SELECT count(*) FROM (SELECT DISTINCT * FROM involved_companies)), (SELECT count(*) FROM cur_ic), (SELECT count(*) FROM cur_ic WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'companies', (SELECT count(*) FROM companies), (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)), (SELECT count(*) FROM cur_c), NULL
  UNION ALL SELECT 'game_time_to_beats', (SELECT count(*) FROM game_time_to_beats), (SELECT count(*) FROM (SELECT DISTINCT * FROM game_time_to_beats)), (SELECT count(*) FROM cur_t), (SELECT count(*) FROM cur_t WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'multiplayer_modes', (SELECT count(*) FROM multiplayer_modes), (SELECT count(*) FROM cur_mm), (SELECT count(*) FROM cur_mm), (SELECT count(*) FROM cur_mm WHERE game IS NOT NULL AND game NOT IN (SELECT id FROM g))
  UNION ALL SELECT 'age_ratings', (SELECT count(*) FROM age_ratings), (SELECT count(*) FROM cur_ar), (SELECT count(*) FROM cur_ar), NULL
  UNION ALL SELECT 'franchises', (SELECT count(*) FROM franchises), (SELECT count(*) FROM (SELECT DISTINCT * FROM franchises)), (SELECT count(*) FROM cur_f), NULL
  UNION ALL SELECT 'platforms', (SELECT count(*) FROM platforms), (SELECT count(*) FROM (SELECT DISTINCT * FROM platforms)), (SELECT count(*) FROM cur_p), NULL
  UNION ALL SELECT 'lookups', (SELECT count(*) FROM lookups), (SELECT count(*) FROM (SELECT DISTINCT * FROM lookups)), (SELECT count(*) FROM cur_lk), NULL)
SELECT t AS table_name, 'delivered_rows' AS check_name, CAST(n AS BIGINT) AS value FROM stats
UNION ALL SELECT t, 'exact_duplicates', CAST(n - d AS BIGINT) FROM stats
UNION ALL SELECT t, 'superseded_versions', CAST(d - c AS BIGINT) FROM stats
UNION ALL SELECT t, 'current_rows', CAST(c AS BIGINT) FROM stats
UNION ALL SELECT t, 'orphan_game', CAST(o AS BIGINT) FROM stats WHERE o IS NOT NULL
