-- Current release rows with the first failing validation rule (NULL when valid).
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
p AS (SELECT * FROM platforms QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT id, game, platform, y, m,
       CASE WHEN game NOT IN (SELECT id FROM g) THEN 'unknown_game'
            WHEN platform IS NOT NULL AND platform NOT IN (SELECT id FROM p) THEN 'unknown_platform'
            WHEN y IS NULL OR y <= 0 THEN 'missing_year'
            WHEN m IS NOT NULL AND (m < 1 OR m > 12) THEN 'bad_month' END AS reject_reason
FROM rd
