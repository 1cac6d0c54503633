WITH two AS (
    SELECT DISTINCT release FROM place_releases WHERE release IS NOT NULL ORDER BY release DESC LIMIT 2
)
SELECT id, release,
       CASE WHEN release = (SELECT max(release) FROM two) THEN 'current' ELSE 'previous' END AS snapshot
FROM place_releases
WHERE release IN (SELECT release FROM two)
