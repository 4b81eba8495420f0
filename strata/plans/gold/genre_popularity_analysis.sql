-- Per known genre: games, rating means, votes, hype, platform reach, hours to beat.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
ttb AS (SELECT * FROM game_time_to_beats QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
ge AS (SELECT id, name FROM lk WHERE entity = 'genres'),
pairs AS (SELECT gg.genre_id, g.* FROM (SELECT id AS game_id, unnest(genres) AS genre_id FROM g) gg
          JOIN g ON g.id = gg.game_id JOIN ge ON ge.id = gg.genre_id),
reach AS (SELECT genre_id, count(DISTINCT platform_id) AS n
          FROM (SELECT genre_id, unnest(platforms) AS platform_id FROM pairs) GROUP BY genre_id),
hours AS (SELECT pairs.genre_id, avg(ttb.normally) AS beat, avg(ttb.completely) AS complete
          FROM pairs JOIN ttb ON ttb.game_id = pairs.id GROUP BY pairs.genre_id),
stats AS (
  SELECT genre_id,
         count(DISTINCT id) AS total_games,
         CAST(round(CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_user_rating,
         CAST(round(CAST(CAST(avg(aggregated_rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_critic_rating,
         CAST(round(CAST(CAST(avg(total_rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_total_rating,
         CAST(sum(rating_count) AS BIGINT) AS total_user_votes,
         CAST(round(CAST(CAST(avg(hypes) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_hype
  FROM pairs GROUP BY genre_id)
SELECT ge.id, ge.id AS genre_id, ge.name AS genre_name, stats.total_games, stats.avg_user_rating,
       stats.avg_critic_rating, stats.avg_total_rating, stats.total_user_votes, stats.avg_hype,
       CAST(coalesce(reach.n, 0) AS BIGINT) AS platform_reach,
       CAST(round(CAST(CAST(hours.beat / 3600.0 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS avg_hours_to_beat,
       CAST(round(CAST(CAST(hours.complete / 3600.0 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS avg_hours_to_complete
FROM stats JOIN ge ON ge.id = stats.genre_id
LEFT JOIN reach ON reach.genre_id = stats.genre_id
LEFT JOIN hours ON hours.genre_id = stats.genre_id
