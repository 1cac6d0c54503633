WITH newest AS (
    SELECT id, geometry FROM place_releases WHERE release = (SELECT max(release) FROM place_releases)
)
SELECT l.id, l.label, n.geometry
FROM labelled_pairs l LEFT JOIN newest n ON l.id = n.id
