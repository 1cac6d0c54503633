SELECT id, release,
       CASE WHEN len(list_filter(socials, lambda s: contains(lower(s), 'facebook.com'))) > 0 THEN 1 ELSE 0 END
           AS has_facebook,
       CASE WHEN len(list_filter(socials, lambda s: contains(lower(s), 'instagram.com'))) > 0 THEN 1 ELSE 0 END
           AS has_instagram
FROM place_releases
