-- Per game with two or more versions: count, first and last stamp, rating change.
WITH v AS (SELECT DISTINCT id, updated_at, total_rating FROM games),
s AS (SELECT id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
      FROM v GROUP BY id HAVING count(*) >= 2)
SELECT s.*, f.total_rating AS first_total_rating, l.total_rating AS last_total_rating,
       l.total_rating - f.total_rating AS rating_change
FROM s JOIN v f ON f.id = s.id AND f.updated_at = s.first_updated_at
JOIN v l ON l.id = s.id AND l.updated_at = s.last_updated_at
