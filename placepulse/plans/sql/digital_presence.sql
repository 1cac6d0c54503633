SELECT id, release,
       CASE WHEN coalesce(len(websites), 0) > 0 THEN 1 ELSE 0 END AS has_website,
       CASE WHEN coalesce(len(socials), 0) > 0 THEN 1 ELSE 0 END AS has_social,
       CASE WHEN coalesce(len(phones), 0) > 0 THEN 1 ELSE 0 END AS has_phone,
       coalesce(len(socials), 0)::INT AS len_socials
FROM place_releases
