WITH rows AS (
    SELECT DISTINCT id, open, p_open,
           1.0e0 - CASE WHEN open = 1 THEN p_open ELSE 1.0e0 - p_open END AS mislabel_score
    FROM fold_scores WHERE model = 'CatBoost' AND version = 3
)
SELECT id, open, p_open, mislabel_score
FROM rows
WHERE EXISTS (SELECT 1 FROM rows WHERE 1.0e0 - mislabel_score < 1.0e0 - 0.90e0)
ORDER BY mislabel_score DESC, id
LIMIT 10
