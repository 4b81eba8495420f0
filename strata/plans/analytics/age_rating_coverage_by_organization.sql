-- Games and distinct rating categories per age-rating organization.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
ar AS (SELECT DISTINCT * FROM age_ratings),
pairs AS (SELECT g.id AS game_id, x.rating_id FROM g, unnest(g.age_ratings) AS x(rating_id))
SELECT ar.organization AS organization_id, o.name AS organization_name,
       count(DISTINCT pairs.game_id) AS games, count(DISTINCT ar.rating_category) AS categories
FROM pairs JOIN ar ON ar.id = pairs.rating_id
LEFT JOIN (SELECT id, name FROM lk WHERE entity = 'age_rating_organizations') o ON o.id = ar.organization
GROUP BY ar.organization, o.name
