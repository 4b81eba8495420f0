-- Re-sent rows and exact arrival delays of every landing table.
WITH r AS (
  SELECT 'games' AS t, id AS k, updated_at - created_at AS d FROM games
  UNION ALL SELECT 'release_dates' AS t, id AS k, updated_at - created_at AS d FROM release_dates
  UNION ALL SELECT 'popularity_primitives' AS t, id AS k, updated_at - calculated_at AS d FROM popularity_primitives
  UNION ALL SELECT 'language_supports' AS t, id AS k, updated_at - created_at AS d FROM language_supports
  UNION ALL SELECT 'involved_companies' AS t, id AS k, updated_at - created_at AS d FROM involved_companies
  UNION ALL SELECT 'companies' AS t, id AS k, updated_at - created_at AS d FROM companies
  UNION ALL SELECT 'game_time_to_beats' AS t, id AS k, updated_at - created_at AS d FROM game_time_to_beats
  UNION ALL SELECT 'multiplayer_modes' AS t, id AS k, CAST(NULL AS BIGINT) AS d FROM multiplayer_modes
  UNION ALL SELECT 'age_ratings' AS t, id AS k, CAST(NULL AS BIGINT) AS d FROM age_ratings
  UNION ALL SELECT 'franchises' AS t, id AS k, updated_at - created_at AS d FROM franchises
  UNION ALL SELECT 'platforms' AS t, id AS k, updated_at - created_at AS d FROM platforms
  UNION ALL SELECT 'lookups', id * 1000 + dense_rank() OVER (ORDER BY entity), updated_at - created_at FROM lookups
)
SELECT t AS table_name, count(*) AS delivered_rows, count(*) - count(DISTINCT k) AS resent_rows,
       (count(*) - count(DISTINCT k)) / count(*) AS resent_share,
       quantile_disc(d, 0.5) AS delay_p50, quantile_disc(d, 0.9) AS delay_p90,
       quantile_disc(d, 0.99) AS delay_p99, max(d) AS delay_max
FROM r GROUP BY t
