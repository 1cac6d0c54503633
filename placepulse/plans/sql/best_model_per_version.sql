WITH board AS (
WITH counts AS (
    SELECT version, model, fold,
           count(*) FILTER (WHERE open = 0 AND prediction = 0) AS n00,
           count(*) FILTER (WHERE open = 0 AND prediction = 1) AS n01,
           count(*) FILTER (WHERE open = 1 AND prediction = 0) AS n10,
           count(*) FILTER (WHERE open = 1 AND prediction = 1) AS n11
    FROM fold_scores GROUP BY version, model, fold
), per_fold AS (
    SELECT version, model, fold,
           (coalesce(CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) END, 0)
            + coalesce(CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) END, 0))
           / ((n00 + n01 > 0)::INT + (n10 + n11 > 0)::INT) AS balanced_accuracy,
           (coalesce(CASE WHEN n00 + n01 + n10 > 0 THEN 2 * n00 / (2 * n00 + n10 + n01) END, 0)
            + coalesce(CASE WHEN n11 + n01 + n10 > 0 THEN 2 * n11 / (2 * n11 + n01 + n10) END, 0))
           / ((n00 + n01 + n10 > 0)::INT + (n11 + n01 + n10 > 0)::INT) AS macro_f1,
           CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0.0e0 END AS closed_precision,
           CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0.0e0 END AS closed_recall
    FROM counts
), auc AS (
    SELECT pos.version, pos.model, pos.fold,
           avg(CASE WHEN pos.p_open > neg.p_open THEN 1.0e0
                    WHEN pos.p_open = neg.p_open THEN 0.5e0 ELSE 0.0e0 END) AS roc_auc
    FROM fold_scores pos JOIN fold_scores neg
      ON pos.version = neg.version AND pos.model = neg.model AND pos.fold = neg.fold
     AND pos.open = 1 AND neg.open = 0
    GROUP BY pos.version, pos.model, pos.fold
)
SELECT f.version, f.model,
       avg(f.balanced_accuracy) AS balanced_accuracy,
       avg(a.roc_auc) AS roc_auc,
       avg(f.macro_f1) AS macro_f1,
       avg(f.closed_precision) AS closed_precision,
       avg(f.closed_recall) AS closed_recall,
       count(*)::INT AS folds
FROM per_fold f LEFT JOIN auc a ON f.version = a.version AND f.model = a.model AND f.fold = a.fold
GROUP BY f.version, f.model
), ranked AS (
    SELECT version, model, balanced_accuracy,
           row_number() OVER (PARTITION BY version ORDER BY balanced_accuracy DESC,
               CASE model WHEN 'CatBoost' THEN 1 WHEN 'XGBoost' THEN 2 WHEN 'Logistic Regression' THEN 3 ELSE 4 END,
               model) AS r
    FROM board
), best AS (
    SELECT version, model AS best_model, balanced_accuracy AS best_score FROM ranked WHERE r = 1
), counts AS (
    SELECT version, model, count(*) AS n FROM fold_scores GROUP BY version, model
)
SELECT b.version, b.best_model, b.best_score,
       b.best_score - (SELECT best_score FROM best WHERE version = 2) AS gain,
       coalesce(c.n, 0)::BIGINT AS rows
FROM best b LEFT JOIN counts c ON b.version = c.version AND b.best_model = c.model
