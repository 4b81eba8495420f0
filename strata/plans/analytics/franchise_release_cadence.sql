-- Per franchise with dated known titles: title count, first and latest release,
-- mean days between consecutive release days and the longest such gap.
WITH f AS (SELECT * FROM franchises QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
t AS (SELECT DISTINCT id AS franchise_id, unnest(games) AS game_id FROM f),
dated AS (SELECT t.franchise_id, g.first_release_date AS d,
                 CAST(floor(g.first_release_date / 86400) AS BIGINT) AS day
          FROM t JOIN g ON g.id = t.game_id WHERE g.first_release_date IS NOT NULL),
gaps AS (SELECT franchise_id, max(gap) AS max_gap_days, avg(gap) AS mean_gap_days FROM (
           SELECT franchise_id, day - lag(day) OVER (PARTITION BY franchise_id ORDER BY day) AS gap
           FROM (SELECT DISTINCT franchise_id, day FROM dated)) GROUP BY franchise_id)
SELECT d.franchise_id, f.name AS franchise_name, count(*) AS dated_titles,
       make_timestamp(min(d.d) * 1000000) AS first_release,
       make_timestamp(max(d.d) * 1000000) AS latest_release,
       any_value(gaps.mean_gap_days) AS mean_gap_days,
       any_value(gaps.max_gap_days) AS max_gap_days
FROM dated d JOIN f ON f.id = d.franchise_id JOIN gaps ON gaps.franchise_id = d.franchise_id
GROUP BY d.franchise_id, f.name
