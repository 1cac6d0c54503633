SELECT id,
       to_json(names) AS names, to_json(categories) AS categories, to_json(websites) AS websites,
       to_json(socials) AS socials, to_json(emails) AS emails, to_json(phones) AS phones,
       to_json(brand) AS brand, to_json(addresses) AS addresses, to_json(sources) AS sources,
       operating_status
FROM place_releases
WHERE release = (SELECT max(release) FROM place_releases)
