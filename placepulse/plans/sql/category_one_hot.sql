WITH decoded AS (
    SELECT id,
           CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown'
                WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown'
                WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL
                ELSE json_extract_string(categories, '$.primary') END AS category
    FROM labelled_pairs
), counts AS (
    SELECT category, count(*) AS places FROM decoded WHERE category IS NOT NULL GROUP BY category
), vocabulary AS (
    SELECT category FROM (
        SELECT category, row_number() OVER (ORDER BY places DESC, category) AS rank FROM counts
    ) WHERE rank <= 20 AND category <> 'unknown'
)
SELECT d.id, CASE WHEN v.category IS NOT NULL THEN d.category ELSE 'other' END AS category_simple
FROM decoded d LEFT JOIN vocabulary v ON d.category = v.category
