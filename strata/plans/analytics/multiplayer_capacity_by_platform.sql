-- Online capacity and co-op share of multiplayer modes per platform value.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
mm AS (SELECT DISTINCT * FROM multiplayer_modes)
SELECT platform AS platform_id, count(*) AS modes, max(onlinemax) AS max_onlinemax,
       CAST(round(CAST(CAST(avg(onlinemax) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_onlinemax,
       CAST(round(CAST(CAST(count(*) FILTER (WHERE onlinecoop) / count(*) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS onlinecoop_share
FROM mm WHERE game IN (SELECT id FROM g)
GROUP BY platform
