WITH cur AS (
    SELECT max(release) AS r FROM place_releases
), prv AS (
    SELECT max(release) AS r FROM place_releases WHERE release < (SELECT r FROM cur)
), p AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM prv) AND id IS NOT NULL
), c AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM cur) AND id IS NOT NULL
)
SELECT coalesce(c.id, p.id) AS id,
       CASE WHEN c.id IS NULL THEN 0 WHEN c.operating_status = 'closed' THEN 0 ELSE 1 END AS label
FROM p FULL OUTER JOIN c ON p.id = c.id
