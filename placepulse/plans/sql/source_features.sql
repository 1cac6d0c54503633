SELECT id, release,
       coalesce(len(sources), 0)::INT AS num_sources,
       coalesce(list_transform(sources, lambda s: coalesce(lower(s.dataset), '')), []::VARCHAR[]) AS source_list,
       CASE WHEN len(list_filter(sources, lambda s: lower(s.dataset) IN ('microsoft', 'msft'))) > 0
            THEN 1 ELSE 0 END AS source_has_msft,
       CASE WHEN coalesce(len(sources), 0) > 1 THEN 1 ELSE 0 END AS is_cross_verified
FROM place_releases
