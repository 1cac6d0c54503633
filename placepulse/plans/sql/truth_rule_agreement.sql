WITH newest AS (
    SELECT max(release) AS r FROM place_releases
), two AS (
    SELECT id, release = (SELECT r FROM newest) AS is_newest, operating_status FROM place_releases
    WHERE release >= (SELECT max(release) FROM place_releases WHERE release < (SELECT r FROM newest))
), rule AS (
    SELECT id, bool_or(is_newest AND operating_status IS DISTINCT FROM 'closed') AS open FROM two GROUP BY id
), hand AS (
    SELECT 'labelled_pairs' AS label_table, id, label AS hand FROM labelled_pairs
    UNION ALL
    SELECT 'unpaired_labels', id, open FROM unpaired_labels
), pairs AS (
    SELECT h.label_table, h.hand = 1 AS hand, r.open AS rule FROM hand h LEFT JOIN rule r ON h.id = r.id
    WHERE h.hand IN (0, 1)
)
SELECT t.label_table,
       count(p.hand) AS labels,
       count(p.rule) AS matched,
       count(*) FILTER (WHERE p.hand AND p.rule) AS both_open,
       count(*) FILTER (WHERE NOT p.hand AND NOT p.rule) AS both_closed,
       count(*) FILTER (WHERE NOT p.hand AND p.rule) AS only_hand_closed,
       count(*) FILTER (WHERE p.hand AND NOT p.rule) AS only_rule_closed,
       count(*) FILTER (WHERE p.hand = p.rule) / nullif(count(p.rule), 0)::DOUBLE AS agreement
FROM (VALUES ('labelled_pairs'), ('unpaired_labels')) t(label_table)
LEFT JOIN pairs p ON p.label_table = t.label_table
GROUP BY t.label_table
