SELECT id, release,
       CASE WHEN len(list_distinct(list_transform(
                list_filter(websites, lambda w: w IS NOT NULL),
                lambda w: regexp_replace(
                        regexp_replace(replace(replace(replace(w, 'http://', ''), 'https://', ''), 'www.', ''),
                                       '^\s+|\s+$', '', 'g'),
                        '^/+|/+$', '', 'g')))) > 1
            THEN 1 ELSE 0 END AS has_conflicting_websites
FROM place_releases
