WITH ages AS (
    SELECT id, release, brand,
           list_min(list_filter(list_transform(sources, lambda s:
               CASE WHEN regexp_full_match(split_part(s.update_time, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day', try_strptime(split_part(s.update_time, 'T', 1), '%Y-%m-%d')::DATE,
                                   DATE '2026-02-04') END),
               lambda a: a IS NOT NULL)) AS latest
    FROM place_releases
), flags AS (
    SELECT id, release,
           CASE WHEN brand IS NOT NULL THEN 1 ELSE 0 END AS is_brand,
           least(greatest(coalesce(latest, 9999), 0), 9999) AS d
    FROM ages
)
SELECT id, release, is_brand,
       is_brand * CASE WHEN d > 365 THEN 1 ELSE 0 END AS brand_x_stale,
       (1 - is_brand) * CASE WHEN d > 180 THEN 1 ELSE 0 END AS nonbrand_stale_risk
FROM flags
