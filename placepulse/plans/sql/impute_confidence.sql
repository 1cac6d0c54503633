WITH v AS (
    SELECT id,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS c,
           coalesce(CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END, 0.0e0) AS b
    FROM labelled_pairs
)
SELECT id, coalesce(c, b) AS confidence_v3, b AS base_confidence, coalesce(c, 0.0e0) AS confidence_v1
FROM v
