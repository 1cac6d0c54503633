WITH cur AS (
    SELECT max(release) AS r FROM place_releases
), prv AS (
    SELECT max(release) AS r FROM place_releases WHERE release < (SELECT r FROM cur)
), p AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM prv) AND id IS NOT NULL
), c AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM cur) AND id IS NOT NULL
), pairs AS (
    SELECT p.sources AS base_sources,
           CASE WHEN c.id IS NULL THEN 0 WHEN c.operating_status = 'closed' THEN 0 ELSE 1 END AS label
    FROM p LEFT JOIN c ON p.id = c.id
), listed AS (
    SELECT unnest(list_distinct(list_filter(list_transform(base_sources, lambda s: lower(trim(s.dataset))),
                                            lambda d: d IS NOT NULL AND d <> ''))) AS dataset,
           label
    FROM pairs
    WHERE base_sources IS NOT NULL
)
SELECT dataset, count(*)::BIGINT AS places, count(*) FILTER (WHERE label = 0)::BIGINT AS closed,
       1.0e0 - avg(label) AS churn_risk
FROM listed
GROUP BY dataset
