WITH newest AS (
    SELECT * FROM place_releases WHERE release = (SELECT max(release) FROM place_releases)
), places AS (
    SELECT id, (bbox.xmin + bbox.xmax) / 2.0e0 AS lon, (bbox.ymin + bbox.ymax) / 2.0e0 AS lat FROM newest
), near AS (
    SELECT DISTINCT p.id, a.point_id, a.mobility_intensity
    FROM places p JOIN activity_points a
      ON sqrt((p.lon - a.lon) * (p.lon - a.lon) + (p.lat - a.lat) * (p.lat - a.lat)) <= 0.0005e0
), sums AS (
    SELECT id, sum(mobility_intensity) AS s FROM near GROUP BY id
), ids AS (
    SELECT id, max(coalesce(len(sources), 0))::INT AS source_count FROM newest GROUP BY id
), scored AS (
    SELECT ids.id, coalesce(sums.s, 0)::BIGINT AS mobility_intensity, ids.source_count
    FROM ids LEFT JOIN sums ON ids.id = sums.id
)
SELECT id, mobility_intensity, source_count,
       mobility_intensity / (source_count + 1.0e0) AS mobility_score,
       CASE WHEN source_count > 2 AND mobility_intensity <= 0.1e0 THEN 1 ELSE 0 END AS is_ghost_candidate
FROM scored
