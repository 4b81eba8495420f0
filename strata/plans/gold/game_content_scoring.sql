-- One row per (game, known age-rating entry) with organization, category and synopsis.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
ar AS (SELECT DISTINCT * FROM age_ratings),
lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
pairs AS (SELECT id AS game_id, name AS game_name, total_rating, total_rating_count,
                 unnest(age_ratings) AS rating_id FROM g)
SELECT md5(CAST(pairs.game_id AS VARCHAR) || '_' || CAST(pairs.rating_id AS VARCHAR)) AS id,
       pairs.game_id, pairs.game_name, org.name AS rating_organization,
       cat.name AS rating_category, ar.synopsis, pairs.total_rating, pairs.total_rating_count
FROM pairs JOIN ar ON ar.id = pairs.rating_id
LEFT JOIN (SELECT id, name FROM lk WHERE entity = 'age_rating_organizations') org ON org.id = ar.organization
LEFT JOIN (SELECT id, name FROM lk WHERE entity = 'age_rating_categories') cat ON cat.id = ar.rating_category
