WITH names AS (
    SELECT release, lead(release) OVER (ORDER BY release) AS next_release
    FROM (SELECT DISTINCT release FROM place_releases WHERE release IS NOT NULL)
), steps AS (
    SELECT release AS previous_release, next_release AS current_release FROM names WHERE next_release IS NOT NULL
), p AS (
    SELECT s.previous_release, s.current_release, r.id, r.categories
    FROM steps s JOIN place_releases r ON r.release = s.previous_release
    WHERE r.id IS NOT NULL
), c AS (
    SELECT s.previous_release, s.current_release, r.id, r.categories, r.operating_status
    FROM steps s JOIN place_releases r ON r.release = s.current_release
    WHERE r.id IS NOT NULL
), pairs AS (
    SELECT coalesce(p.previous_release, c.previous_release) AS previous_release,
           coalesce(p.current_release, c.current_release) AS current_release,
           coalesce(c.categories, p.categories) AS cats,
           CASE WHEN c.id IS NULL THEN 0 WHEN c.operating_status = 'closed' THEN 0 ELSE 1 END AS label
    FROM p FULL OUTER JOIN c
      ON p.previous_release = c.previous_release AND p.current_release = c.current_release AND p.id = c.id
), named AS (
    SELECT previous_release, current_release,
           CASE WHEN cats IS NULL THEN 'unknown' ELSE cats.primary END AS category, label
    FROM pairs
)
SELECT previous_release, current_release, category, count(*)::BIGINT AS places, 1.0e0 - avg(label) AS churn_risk
FROM named
WHERE category IS NOT NULL
GROUP BY previous_release, current_release, category
HAVING count(*) >= 10
