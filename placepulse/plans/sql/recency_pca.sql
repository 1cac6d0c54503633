WITH ages AS (
    SELECT id, list_filter(list_transform(
               CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN json_extract(sources, '$[*]') END,
               lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.update_time')) = 'VARCHAR'
                    AND regexp_full_match(split_part(json_extract_string(e, '$.update_time'), 'T', 1),
                                          '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day',
                             try_strptime(split_part(json_extract_string(e, '$.update_time'), 'T', 1), '%Y-%m-%d')::DATE,
                             DATE '2026-02-04') END),
           lambda a: a IS NOT NULL) AS a
    FROM labelled_pairs
), xy AS (
    SELECT id, coalesce(list_min(a), 9999) * 1.0e0 AS x, coalesce(list_avg(a), 9999.0e0) AS y FROM ages
), m AS (
    SELECT avg(x) AS mx, avg(y) AS my,
           coalesce(var_samp(x), 0) AS vx, coalesce(var_samp(y), 0) AS vy, coalesce(covar_samp(x, y), 0) AS c
    FROM xy
), e AS (
    SELECT *, (vx + vy) / 2 + sqrt(((vx - vy) / 2) * ((vx - vy) / 2) + c * c) AS big FROM m
), v AS (
    SELECT *,
           CASE WHEN c <> 0 THEN big - vy WHEN vx >= vy THEN 1.0e0 ELSE 0.0e0 END AS a0,
           CASE WHEN c <> 0 THEN c WHEN vx >= vy THEN 0.0e0 ELSE 1.0e0 END AS b0
    FROM e
), u AS (
    SELECT *, a0 / sqrt(a0 * a0 + b0 * b0) AS a1, b0 / sqrt(a0 * a0 + b0 * b0) AS b1 FROM v
), s AS (
    SELECT *,
           CASE WHEN a1 < 0 OR (a1 = 0 AND b1 < 0) THEN -a1 ELSE a1 END AS a,
           CASE WHEN a1 < 0 OR (a1 = 0 AND b1 < 0) THEN -b1 ELSE b1 END AS b
    FROM u
)
SELECT xy.id, s.a * (xy.x - s.mx) + s.b * (xy.y - s.my) AS recency_pca,
       CASE WHEN s.vx + s.vy > 0 THEN s.big / (s.vx + s.vy) END AS explained_variance_ratio
FROM xy CROSS JOIN s
