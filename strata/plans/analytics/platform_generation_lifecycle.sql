-- Per platform generation: first, last and peak release year, and its distinct games.
WITH r AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
released AS (SELECT DISTINCT p.generation, r.game, r.y FROM r
             JOIN (SELECT DISTINCT id, generation FROM platforms) p ON p.id = r.platform
             WHERE r.y > 0 AND r.game IN (SELECT id FROM games)),
years AS (SELECT generation, y, count(*) AS n FROM released GROUP BY ALL),
peak AS (SELECT * FROM years QUALIFY row_number() OVER (PARTITION BY generation ORDER BY n DESC, y) = 1)
SELECT released.generation, min(released.y) AS first_release_year, max(released.y) AS last_release_year,
       count(DISTINCT game) AS games, any_value(peak.y) AS peak_year, any_value(peak.n) AS peak_year_games
FROM released JOIN peak ON peak.generation IS NOT DISTINCT FROM released.generation
GROUP BY released.generation
