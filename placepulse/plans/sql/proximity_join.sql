WITH newest AS (
    SELECT * FROM place_releases WHERE release = (SELECT max(release) FROM place_releases)
), places AS (
    SELECT id, (bbox.xmin + bbox.xmax) / 2.0e0 AS lon, (bbox.ymin + bbox.ymax) / 2.0e0 AS lat FROM newest
)
SELECT p.id, a.point_id, a.mobility_intensity
FROM places p LEFT JOIN activity_points a
  ON sqrt((p.lon - a.lon) * (p.lon - a.lon) + (p.lat - a.lat) * (p.lat - a.lat)) <= 0.0005e0
