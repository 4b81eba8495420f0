-- Every platform with its type, family, game count, rating means and release span.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
pairs AS (SELECT id, rating, aggregated_rating, first_release_date, unnest(platforms) AS platform_id FROM g),
stats AS (
  SELECT platform_id, count(DISTINCT id) AS total_games,
         CAST(round(CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_user_rating,
         CAST(round(CAST(CAST(avg(aggregated_rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_critic_rating,
         make_timestamp(min(first_release_date) * 1000000) AS earliest_game_release,
         make_timestamp(max(first_release_date) * 1000000) AS latest_game_release
  FROM pairs GROUP BY platform_id)
SELECT p.id, p.id AS platform_id, p.name AS platform_name, p.abbreviation,
       pt.name AS platform_type, pf.name AS platform_family, p.generation,
       CAST(coalesce(stats.total_games, 0) AS BIGINT) AS total_games,
       stats.avg_user_rating, stats.avg_critic_rating, stats.earliest_game_release,
       stats.latest_game_release
FROM p LEFT JOIN stats ON stats.platform_id = p.id
LEFT JOIN (SELECT id, name FROM lk WHERE entity = 'platform_types') pt ON pt.id = p.platform_type
LEFT JOIN (SELECT id, name FROM lk WHERE entity = 'platform_families') pf ON pf.id = p.platform_family
