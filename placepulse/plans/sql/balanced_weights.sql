SELECT id, label, count(*) OVER () / (2.0e0 * count(*) OVER (PARTITION BY label)) AS weight
FROM labelled_pairs
WHERE label IS NOT NULL
