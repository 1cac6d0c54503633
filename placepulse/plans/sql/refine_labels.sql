WITH rows AS (
    SELECT id, open, CASE WHEN open = 1 THEN p_open ELSE 1.0e0 - p_open END AS p_label
    FROM fold_scores WHERE model = 'CatBoost' AND version = 3
)
SELECT DISTINCT id, open FROM rows WHERE NOT (p_label < 1.0e0 - 0.90e0)
