-- Current game rows with text dates and ratings rounded half away from zero.
-- _silver_created_at is a run stamp and is not compared.
WITH cur AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT *, strftime(make_timestamp(created_at * 1000000), '%Y-%m-%d %H:%M:%S') AS created_at_ts, strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at_ts, strftime(make_timestamp(first_release_date * 1000000), '%Y-%m-%d %H:%M:%S') AS first_release_date_ts, CAST(round(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS rating_fr, CAST(round(CAST(CAST(total_rating AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total_rating_fr, CAST(round(CAST(CAST(aggregated_rating AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS aggregated_rating_fr
FROM cur
