WITH ages AS (
    SELECT id, release,
           list_min(list_filter(list_transform(sources, lambda s:
               CASE WHEN regexp_full_match(split_part(s.update_time, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day', try_strptime(split_part(s.update_time, 'T', 1), '%Y-%m-%d')::DATE,
                                   DATE '2026-02-04') END),
               lambda a: a IS NOT NULL)) AS latest
    FROM place_releases
), clamped AS (
    SELECT id, release, least(greatest(coalesce(latest, 9999), 0), 9999) AS d FROM ages
)
SELECT id, release,
       ln(1.0e0 + d) AS log_days_since_update,
       CASE WHEN d > 180 THEN 1 ELSE 0 END AS is_stale_6mo,
       CASE WHEN d > 365 THEN 1 ELSE 0 END AS is_stale_1yr,
       CASE WHEN d > 730 THEN 1 ELSE 0 END AS is_stale_2yr,
       CASE WHEN d <= 90 THEN 0 WHEN d <= 365 THEN 1 WHEN d <= 730 THEN 2 ELSE 3 END AS recency_bucket
FROM clamped
