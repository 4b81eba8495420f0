-- One row per popularity measurement with a text timestamp and the value rounded to 4 places.
-- _silver_created_at is a run stamp and is not compared.
WITH cur AS (SELECT * FROM popularity_primitives QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT *, strftime(make_timestamp(created_at * 1000000), '%Y-%m-%d %H:%M:%S') AS created_at_ts, strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at_ts, strftime(make_timestamp(calculated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS calculated_at_ts, CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS popularity_value
FROM cur
