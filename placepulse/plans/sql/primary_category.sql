WITH decoded AS (
    SELECT id,
           CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown'
                WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown'
                WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL
                ELSE json_extract_string(categories, '$.primary') END AS category_primary
    FROM labelled_pairs
)
SELECT id, category_primary, CASE WHEN category_primary = 'unknown' THEN 1 ELSE 0 END AS cat_is_unknown
FROM decoded
