-- Typed edges from each current game to the games in its add-on and remake lists.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
edges AS (
  SELECT DISTINCT * FROM (
    SELECT g.id AS game_id, x.r AS related_game_id, 'dlc' AS relation FROM g, unnest(g.dlcs) AS x(r)
    UNION ALL SELECT g.id, x.r, 'expansion' FROM g, unnest(g.expansions) AS x(r)
    UNION ALL SELECT g.id, x.r, 'remake' FROM g, unnest(g.remakes) AS x(r)
    UNION ALL SELECT g.id, x.r, 'remaster' FROM g, unnest(g.remasters) AS x(r)))
SELECT game_id, related_game_id, relation, related_game_id IN (SELECT id FROM g) AS related_known FROM edges
