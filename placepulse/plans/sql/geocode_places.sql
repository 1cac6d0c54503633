WITH firsts AS (
    SELECT id, CASE WHEN json_valid(addresses) AND json_type(addresses) = 'ARRAY' AND json_array_length(addresses) > 0
                 THEN json_extract(addresses, '$[0]') END AS first FROM labelled_pairs
), parts AS (
    SELECT id,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.freeform') = 'VARCHAR' THEN json_extract_string(first, '$.freeform') END END AS freeform,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.locality') = 'VARCHAR' THEN json_extract_string(first, '$.locality') END END AS locality,
           CASE WHEN json_type(first) = 'OBJECT' THEN CASE WHEN json_type(first, '$.country') = 'VARCHAR' THEN json_extract_string(first, '$.country') END END AS country
    FROM firsts
), queries AS (
    SELECT id,
           CASE WHEN freeform IS NULL AND locality IS NULL AND country IS NULL THEN NULL
                ELSE concat_ws(', ', freeform, locality, country) END AS query
    FROM parts
), best AS (
    SELECT query, arg_min(struct_pack(lon := lon, lat := lat), rank) AS hit FROM gazetteer_hits GROUP BY query
)
SELECT q.id, q.query, b.hit.lon AS lon, b.hit.lat AS lat
FROM queries q LEFT JOIN best b ON q.query = b.query
