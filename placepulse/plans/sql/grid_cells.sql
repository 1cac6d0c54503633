WITH newest AS (
    SELECT * FROM place_releases WHERE release = (SELECT max(release) FROM place_releases)
), centres AS (
    SELECT (bbox.xmin + bbox.xmax) / 2.0e0 AS lon, (bbox.ymin + bbox.ymax) / 2.0e0 AS lat FROM newest
)
SELECT round_even(lon * 10.0e0, 0) / 10.0e0 AS cell_lon,
       round_even(lat * 10.0e0, 0) / 10.0e0 AS cell_lat,
       count(*)::BIGINT AS places,
       min(lon) - 0.01e0 AS xmin,
       min(lat) - 0.01e0 AS ymin,
       max(lon) + 0.01e0 AS xmax,
       max(lat) + 0.01e0 AS ymax
FROM centres
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1, 2
