WITH cur AS (
    SELECT max(release) AS r FROM place_releases
), prv AS (
    SELECT max(release) AS r FROM place_releases WHERE release < (SELECT r FROM cur)
), two AS (
    SELECT * FROM place_releases WHERE release IN ((SELECT r FROM cur), (SELECT r FROM prv))
), scoped AS (
    SELECT 'all' AS scope, * FROM two
    UNION ALL
    SELECT 'nyc', * FROM two
    WHERE bbox.xmin >= -74.2591e0 AND bbox.ymin >= 40.4774e0 AND bbox.xmax <= -73.7003e0 AND bbox.ymax <= 40.9176e0
    UNION ALL
    SELECT 'sf', * FROM two
    WHERE bbox.xmin >= -122.52e0 AND bbox.ymin >= 37.70e0 AND bbox.xmax <= -122.35e0 AND bbox.ymax <= 37.84e0
), p AS (
    SELECT * FROM scoped WHERE release = (SELECT r FROM prv)
), c AS (
    SELECT * FROM scoped WHERE release = (SELECT r FROM cur)
), pairs AS (
    SELECT coalesce(p.scope, c.scope) AS scope,
           CASE WHEN c.id IS NULL THEN 0 WHEN c.operating_status = 'closed' THEN 0 ELSE 1 END AS label
    FROM (SELECT * FROM p WHERE id IS NOT NULL) p
    FULL OUTER JOIN (SELECT * FROM c WHERE id IS NOT NULL) c ON p.scope = c.scope AND p.id = c.id
), row_counts AS (
    SELECT scope,
           count(*) FILTER (WHERE release = (SELECT r FROM prv))::BIGINT AS previous_rows,
           count(*) FILTER (WHERE release = (SELECT r FROM cur))::BIGINT AS current_rows
    FROM scoped GROUP BY scope
), pair_counts AS (
    SELECT scope,
           count(*) FILTER (WHERE label = 1)::BIGINT AS open_pairs,
           count(*) FILTER (WHERE label = 0)::BIGINT AS closed_pairs
    FROM pairs GROUP BY scope
), vanished AS (
    SELECT scope, count(DISTINCT id)::BIGINT AS vanished FROM p
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.scope = p.scope AND c.id = p.id)
    GROUP BY scope
), fresh AS (
    SELECT scope, count(DISTINCT id)::BIGINT AS new FROM c
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.scope = c.scope AND p.id = c.id)
    GROUP BY scope
)
SELECT s.scope,
       coalesce(r.previous_rows, 0)::BIGINT AS previous_rows,
       coalesce(r.current_rows, 0)::BIGINT AS current_rows,
       coalesce(pc.open_pairs, 0)::BIGINT AS open_pairs,
       coalesce(pc.closed_pairs, 0)::BIGINT AS closed_pairs,
       coalesce(v.vanished, 0)::BIGINT AS vanished,
       coalesce(f.new, 0)::BIGINT AS new
FROM (VALUES ('all'), ('nyc'), ('sf')) s(scope)
LEFT JOIN row_counts r ON r.scope = s.scope
LEFT JOIN pair_counts pc ON s.scope = pc.scope
LEFT JOIN vanished v ON s.scope = v.scope
LEFT JOIN fresh f ON s.scope = f.scope
