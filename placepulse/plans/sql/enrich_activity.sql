WITH firsts AS (
    SELECT id, sources, CASE WHEN json_valid(addresses) AND json_type(addresses) = 'ARRAY' AND json_array_length(addresses) > 0
                 THEN json_extract(addresses, '$[0]') END AS first FROM labelled_pairs
), parts AS (
    SELECT id, sources,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.freeform') = 'VARCHAR' THEN json_extract_string(first, '$.freeform') END END AS freeform,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.locality') = 'VARCHAR' THEN json_extract_string(first, '$.locality') END END AS locality,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.country') = 'VARCHAR' THEN json_extract_string(first, '$.country') END END AS country
    FROM firsts
), queries AS (
    SELECT id, sources,
           CASE WHEN freeform IS NULL AND locality IS NULL AND country IS NULL THEN NULL
                ELSE concat_ws(', ', freeform, locality, country) END AS query
    FROM parts
), best AS (
    SELECT query, arg_min(struct_pack(lon := lon, lat := lat), rank) AS hit FROM gazetteer_hits GROUP BY query
), located AS (
    SELECT q.id, b.hit.lon AS lon, b.hit.lat AS lat,
           (CASE WHEN json_valid(q.sources) AND json_type(q.sources) = 'ARRAY'
                 THEN json_array_length(q.sources) ELSE 0 END)::INT AS source_count
    FROM queries q LEFT JOIN best b ON q.query = b.query
), summed AS (
    SELECT id, source_count,
           coalesce((SELECT sum(a.mobility_intensity) FROM activity_points a
                     WHERE sqrt((l.lon - a.lon) * (l.lon - a.lon) + (l.lat - a.lat) * (l.lat - a.lat)) <= 0.0005e0),
                    0)::BIGINT AS mobility_intensity
    FROM located l
)
SELECT id, mobility_intensity, source_count,
       mobility_intensity / (source_count + 1.0e0) AS mobility_score,
       CASE WHEN source_count > 2 AND mobility_intensity <= 0.1e0 THEN 1 ELSE 0 END AS is_ghost_candidate
FROM summed
