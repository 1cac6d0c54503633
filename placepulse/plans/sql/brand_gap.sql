WITH groups AS (
    SELECT DISTINCT version, model FROM fold_scores
), counts AS (
    SELECT version, model, is_brand, count(*) AS n,
           count(*) FILTER (WHERE open = 0 AND prediction = 0) AS n00,
           count(*) FILTER (WHERE open = 0 AND prediction = 1) AS n01,
           count(*) FILTER (WHERE open = 1 AND prediction = 0) AS n10,
           count(*) FILTER (WHERE open = 1 AND prediction = 1) AS n11
    FROM fold_scores WHERE is_brand IN (0, 1) GROUP BY version, model, is_brand
), scored AS (
    SELECT version, model, is_brand, n,
           CASE WHEN n > 30 THEN
               (coalesce(CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) END, 0)
                + coalesce(CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) END, 0))
               / ((n00 + n01 > 0)::INT + (n10 + n11 > 0)::INT)
           END AS bal
    FROM counts
), wide AS (
    SELECT g.version, g.model,
           coalesce(b.n, 0)::BIGINT AS brand_rows,
           coalesce(nb.n, 0)::BIGINT AS nonbrand_rows,
           b.bal AS brand_balanced_accuracy,
           nb.bal AS nonbrand_balanced_accuracy
    FROM groups g
    LEFT JOIN scored b ON g.version = b.version AND g.model = b.model AND b.is_brand = 1
    LEFT JOIN scored nb ON g.version = nb.version AND g.model = nb.model AND nb.is_brand = 0
)
SELECT *, brand_balanced_accuracy - nonbrand_balanced_accuracy AS gap,
       abs(brand_balanced_accuracy - nonbrand_balanced_accuracy) > 0.05e0 AS significant
FROM wide
