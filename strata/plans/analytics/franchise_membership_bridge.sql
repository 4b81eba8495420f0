-- Distinct (franchise, listed game) pairs with a flag for known games.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT * FROM franchises QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
pairs AS (SELECT DISTINCT f.id AS franchise_id, x.game_id FROM f, unnest(f.games) AS x(game_id))
SELECT franchise_id, game_id, game_id IN (SELECT id FROM g) AS is_known_game FROM pairs
