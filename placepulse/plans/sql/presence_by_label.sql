SELECT label,
       count(*)::BIGINT AS rows,
       count(websites)::BIGINT AS websites_present,
       count(socials)::BIGINT AS socials_present,
       count(phones)::BIGINT AS phones_present,
       avg(CASE WHEN isnan(confidence) THEN NULL ELSE confidence END) AS mean_confidence
FROM labelled_pairs
GROUP BY label
