-- Days from a game's first dated release to its first release on each platform.
WITH rd AS (SELECT * FROM release_dates QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
f AS (SELECT game AS game_id, platform AS platform_id, min(date) AS d FROM rd
      WHERE date IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2)
SELECT game_id, platform_id, make_timestamp(d * 1000000) AS first_release,
       CAST(floor((d - min(d) OVER (PARTITION BY game_id)) / 86400) AS BIGINT) AS lag_days
FROM f
