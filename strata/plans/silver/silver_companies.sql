-- Current company rows with text dates.
-- _silver_created_at is a run stamp and is not compared.
WITH cur AS (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT *, strftime(make_timestamp(created_at * 1000000), '%Y-%m-%d %H:%M:%S') AS created_at_ts, strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%d %H:%M:%S') AS updated_at_ts, strftime(make_timestamp(start_date * 1000000), '%Y-%m-%d %H:%M:%S') AS start_date_ts, strftime(make_timestamp(change_date * 1000000), '%Y-%m-%d %H:%M:%S') AS change_date_ts
FROM cur
