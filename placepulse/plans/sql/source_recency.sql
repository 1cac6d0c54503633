WITH ages AS (
    SELECT id, release,
           list_filter(list_transform(sources, lambda s:
               CASE WHEN regexp_full_match(split_part(s.update_time, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day', try_strptime(split_part(s.update_time, 'T', 1), '%Y-%m-%d')::DATE,
                                   DATE '2026-02-04') END),
               lambda a: a IS NOT NULL) AS a
    FROM place_releases
)
SELECT id, release,
       coalesce(list_min(a), 9999)::INT AS days_since_latest_update,
       coalesce(list_max(a), 9999)::INT AS days_since_oldest_update,
       coalesce(list_avg(a), 9999.0e0) AS avg_days_since_update
FROM ages
