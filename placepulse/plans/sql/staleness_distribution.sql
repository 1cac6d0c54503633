WITH ages AS (
    SELECT list_filter(list_transform(
               CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN json_extract(sources, '$[*]') END,
               lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.update_time')) = 'VARCHAR'
                    AND regexp_full_match(split_part(json_extract_string(e, '$.update_time'), 'T', 1),
                                          '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day',
                             try_strptime(split_part(json_extract_string(e, '$.update_time'), 'T', 1), '%Y-%m-%d')::DATE,
                             DATE '2026-02-04') END),
           lambda a: a IS NOT NULL) AS a
    FROM labelled_pairs
), latest AS (
    SELECT coalesce(list_min(a), 9999) AS d FROM ages
)
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE d <= 180)::BIGINT AS fresh,
       count(*) FILTER (WHERE d > 180 AND d <= 365)::BIGINT AS aged_181_365,
       count(*) FILTER (WHERE d > 365 AND d <= 730)::BIGINT AS aged_366_730,
       count(*) FILTER (WHERE d > 730)::BIGINT AS aged_over_730,
       count(*) FILTER (WHERE d <= 180) / count(*) AS fresh_share
FROM latest
