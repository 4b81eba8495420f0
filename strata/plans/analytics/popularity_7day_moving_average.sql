-- Trailing seven-day average of each game's daily mean popularity (days without data skipped).
WITH d AS (SELECT game_id, popularity_type, CAST(make_timestamp(calculated_at * 1000000) AS DATE) AS day, avg(value) AS daily_mean
           FROM (SELECT DISTINCT * FROM popularity_primitives) GROUP BY 1, 2, 3)
SELECT game_id, popularity_type, day, daily_mean,
       count(*) OVER w AS days_in_window, avg(daily_mean) OVER w AS ma7
FROM d
WINDOW w AS (PARTITION BY game_id, popularity_type ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
