WITH tokens AS (
    SELECT id, release, websites, socials,
           lower(split_part(split_part(
               replace(replace(replace(websites[1], 'http://', ''), 'https://', ''), 'www.', ''),
               '/', 1), '.', 1)) AS token
    FROM place_releases
)
SELECT id, release,
       CASE WHEN coalesce(len(websites), 0) > 0 AND coalesce(len(socials), 0) > 0 AND token IS NOT NULL
             AND len(list_filter(socials, lambda s: s IS NOT NULL AND contains(lower(s), token))) > 0
            THEN 1 ELSE 0 END AS digital_congruence
FROM tokens
