SELECT 'place_releases' AS table_name, 'id' AS key_column, count(*)::BIGINT AS rows,
       count(DISTINCT id)::BIGINT AS distinct_keys, count(*) = count(DISTINCT id) AS is_unique
FROM place_releases
UNION ALL
SELECT 'labelled_pairs', 'id', count(*)::BIGINT, count(DISTINCT id)::BIGINT, count(*) = count(DISTINCT id)
FROM labelled_pairs
UNION ALL
SELECT 'unpaired_labels', 'id', count(*)::BIGINT, count(DISTINCT id)::BIGINT, count(*) = count(DISTINCT id)
FROM unpaired_labels
UNION ALL
SELECT 'activity_points', 'point_id', count(*)::BIGINT, count(DISTINCT point_id)::BIGINT,
       count(*) = count(DISTINCT point_id)
FROM activity_points
UNION ALL
SELECT 'gazetteer_hits', 'query', count(*)::BIGINT, count(DISTINCT query)::BIGINT, count(*) = count(DISTINCT query)
FROM gazetteer_hits
UNION ALL
SELECT 'fold_scores', 'id', count(*)::BIGINT, count(DISTINCT id)::BIGINT, count(*) = count(DISTINCT id)
FROM fold_scores
