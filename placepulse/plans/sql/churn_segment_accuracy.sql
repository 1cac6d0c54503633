WITH medians AS (
    SELECT version, model, median(category_churn_risk) AS risk_median FROM fold_scores GROUP BY version, model
), tagged AS (
    SELECT s.*, m.risk_median,
           coalesce(s.category_churn_risk >= m.risk_median, false) AS high
    FROM fold_scores s JOIN medians m ON s.version = m.version AND s.model = m.model
), counts AS (
    SELECT version, model, high, count(*) AS n,
           count(*) FILTER (WHERE open = 0 AND prediction = 0) AS n00,
           count(*) FILTER (WHERE open = 0 AND prediction = 1) AS n01,
           count(*) FILTER (WHERE open = 1 AND prediction = 0) AS n10,
           count(*) FILTER (WHERE open = 1 AND prediction = 1) AS n11
    FROM tagged GROUP BY version, model, high
), scored AS (
    SELECT version, model, high, n,
           CASE WHEN n > 30 THEN
               (coalesce(CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) END, 0)
                + coalesce(CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) END, 0))
               / ((n00 + n01 > 0)::INT + (n10 + n11 > 0)::INT)
           END AS bal
    FROM counts
)
SELECT m.version, m.model, m.risk_median,
       coalesce(h.n, 0)::BIGINT AS high_rows,
       coalesce(l.n, 0)::BIGINT AS low_rows,
       h.bal AS high_balanced_accuracy,
       l.bal AS low_balanced_accuracy
FROM medians m
LEFT JOIN scored h ON m.version = h.version AND m.model = h.model AND h.high
LEFT JOIN scored l ON m.version = l.version AND m.model = l.model AND NOT l.high
