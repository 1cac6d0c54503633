SELECT id,
       CASE WHEN brand IS NULL OR regexp_replace(brand, '^\s+|\s+$', '', 'g') IN ('', 'null', '[]')
            THEN 0 ELSE 1 END AS is_brand,
       CASE WHEN brand IS NULL OR brand IN ('', 'null', '[]') THEN 0 ELSE 1 END AS is_brand_v1
FROM labelled_pairs
