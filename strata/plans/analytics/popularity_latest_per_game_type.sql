-- Latest measurement per (game, popularity type), ties to the greatest id.
SELECT game_id, popularity_type, id, value, make_timestamp(calculated_at * 1000000) AS calculated_at
FROM (SELECT DISTINCT * FROM popularity_primitives)
QUALIFY row_number() OVER (PARTITION BY game_id, popularity_type ORDER BY calculated_at DESC, id DESC) = 1
