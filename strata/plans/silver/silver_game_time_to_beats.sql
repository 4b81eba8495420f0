-- Current time-to-beat rows with durations in hours.
-- _silver_created_at is a run stamp and is not compared.
WITH cur AS (SELECT * FROM game_time_to_beats QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT *, strftime(make_timestamp(created_at * 1000000), '%Y-%m-%d %H:%M:%S') AS created_at_ts, strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at_ts, normally / 3600 AS normally_hours, hastily / 3600 AS hastily_hours, completely / 3600 AS completely_hours
FROM cur
