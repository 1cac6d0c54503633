WITH rows AS (
    SELECT open, CASE WHEN open = 1 THEN p_open ELSE 1.0e0 - p_open END AS p_label
    FROM fold_scores WHERE model = 'CatBoost' AND version = 3
)
SELECT open, count(*) FILTER (WHERE p_label < 1.0e0 - 0.90e0)::BIGINT AS suspect_rows, count(*)::BIGINT AS rows
FROM rows
GROUP BY open
