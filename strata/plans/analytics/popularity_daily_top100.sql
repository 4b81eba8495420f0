-- Per (day, popularity type) the games ranked by their highest value that day, rank <= 100.
WITH d AS (SELECT CAST(make_timestamp(calculated_at * 1000000) AS DATE) AS day, popularity_type, game_id, max(value) AS day_value
           FROM (SELECT DISTINCT * FROM popularity_primitives) GROUP BY 1, 2, 3)
SELECT day, popularity_type, game_id, day_value, CAST(rank() OVER (PARTITION BY day, popularity_type ORDER BY day_value DESC) AS BIGINT) AS rank
FROM d QUALIFY rank() OVER (PARTITION BY day, popularity_type ORDER BY day_value DESC) <= 100
