-- Languages ranked by games offering them as audio, with subtitle and interface counts.
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1), lk AS (SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC) = 1),
ls AS (SELECT * FROM language_supports QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
lang AS (SELECT id, name FROM lk WHERE entity = 'languages'),
per_lang AS (
  SELECT lang.id AS language_id, lang.name AS language_name,
         count(DISTINCT CASE WHEN ls.language_support_type = 1 THEN ls.game END) AS audio_games,
         count(DISTINCT CASE WHEN ls.language_support_type = 2 THEN ls.game END) AS subtitle_games,
         count(DISTINCT CASE WHEN ls.language_support_type = 3 THEN ls.game END) AS interface_games
  FROM ls JOIN lang ON lang.id = ls.language
  WHERE ls.game IN (SELECT id FROM g)
  GROUP BY lang.id, lang.name)
SELECT *, CAST(rank() OVER (ORDER BY audio_games DESC) AS BIGINT) AS audio_rank FROM per_lang
