-- Distinct games each company published per UTC release year.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
ic AS (SELECT * FROM involved_companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT ic.company AS company_id, CAST(year(make_timestamp(g.first_release_date * 1000000)) AS BIGINT) AS release_year,
       count(DISTINCT g.id) AS games_published
FROM ic JOIN g ON g.id = ic.game
WHERE ic.publisher AND g.first_release_date IS NOT NULL
GROUP BY 1, 2
