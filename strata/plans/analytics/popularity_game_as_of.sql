-- Every measurement with the newest game version that was not later than it.
WITH m AS (SELECT DISTINCT id, game_id, popularity_type, calculated_at, value FROM popularity_primitives),
v AS (SELECT DISTINCT id AS game, updated_at, total_rating, total_rating_count, hypes FROM games)
SELECT m.*, v.updated_at AS game_updated_at, v.total_rating, v.total_rating_count, v.hypes
FROM m ASOF LEFT JOIN v ON v.game = m.game_id AND v.updated_at <= m.calculated_at
