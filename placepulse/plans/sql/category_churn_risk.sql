WITH decoded AS (
    SELECT id, label,
           CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown'
                WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown'
                WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL
                ELSE json_extract_string(categories, '$.primary') END AS category_primary
    FROM labelled_pairs
), rates AS (
    SELECT category_primary, 1.0e0 - avg(label) AS rate
    FROM decoded WHERE category_primary IS NOT NULL
    GROUP BY category_primary HAVING count(label) >= 10
)
SELECT d.id, d.category_primary, coalesce(r.rate, (SELECT median(rate) FROM rates)) AS category_churn_risk
FROM decoded d LEFT JOIN rates r ON d.category_primary = r.category_primary
