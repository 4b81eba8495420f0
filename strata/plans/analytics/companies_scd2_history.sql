-- One row per company version with its validity interval.
WITH v AS (SELECT DISTINCT id, updated_at, name, status, parent FROM companies)
SELECT id, CAST(row_number() OVER w AS BIGINT) AS version, name, status, parent,
       make_timestamp(updated_at * 1000000) AS valid_from,
       lead(make_timestamp(updated_at * 1000000)) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
