WITH counts AS (
    SELECT version, model,
           count(*) FILTER (WHERE open = 0 AND prediction = 0) AS n00,
           count(*) FILTER (WHERE open = 0 AND prediction = 1) AS n01,
           count(*) FILTER (WHERE open = 1 AND prediction = 0) AS n10,
           count(*) FILTER (WHERE open = 1 AND prediction = 1) AS n11
    FROM fold_scores GROUP BY version, model
)
SELECT version, model,
       (coalesce(CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) END, 0)
        + coalesce(CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) END, 0))
       / ((n00 + n01 > 0)::INT + (n10 + n11 > 0)::INT) AS balanced_accuracy,
       (coalesce(CASE WHEN n00 + n01 + n10 > 0 THEN 2 * n00 / (2 * n00 + n10 + n01) END, 0)
        + coalesce(CASE WHEN n11 + n01 + n10 > 0 THEN 2 * n11 / (2 * n11 + n01 + n10) END, 0))
       / ((n00 + n01 + n10 > 0)::INT + (n11 + n01 + n10 > 0)::INT) AS macro_f1,
       CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0.0e0 END AS closed_precision,
       CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0.0e0 END AS closed_recall
FROM counts
