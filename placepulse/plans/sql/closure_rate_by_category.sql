WITH cur AS (
    SELECT max(release) AS r FROM place_releases
), prv AS (
    SELECT max(release) AS r FROM place_releases WHERE release < (SELECT r FROM cur)
), p AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM prv) AND id IS NOT NULL
), c AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM cur) AND id IS NOT NULL
), pairs AS (
    SELECT coalesce(c.categories, p.categories) AS cats,
           CASE WHEN c.id IS NULL THEN 0 WHEN c.operating_status = 'closed' THEN 0 ELSE 1 END AS label
    FROM p FULL OUTER JOIN c ON p.id = c.id
), named AS (
    SELECT CASE WHEN cats IS NULL THEN 'unknown' ELSE cats.primary END AS category, label FROM pairs
)
SELECT category, count(*)::BIGINT AS places, 1.0e0 - avg(label) AS churn_risk
FROM named
WHERE category IS NOT NULL
GROUP BY category
HAVING count(*) >= 10
