WITH decoded AS (
    SELECT CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown'
                WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown'
                WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL
                ELSE json_extract_string(categories, '$.primary') END AS category
    FROM labelled_pairs
), counts AS (
    SELECT category, count(*)::BIGINT AS places FROM decoded WHERE category IS NOT NULL GROUP BY category
), ranked AS (
    SELECT category, places, row_number() OVER (ORDER BY places DESC, category)::INT AS rank FROM counts
)
SELECT category, places, rank FROM ranked WHERE rank <= 20 AND category <> 'unknown'
