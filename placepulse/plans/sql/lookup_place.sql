WITH newest AS (
    SELECT id, geometry FROM place_releases WHERE release = (SELECT max(release) FROM place_releases)
)
SELECT id, geometry FROM newest WHERE id = (SELECT min(id) FROM newest)
