SELECT id, to_json(names) AS names, to_json(categories) AS categories, confidence,
       to_json(websites) AS websites, to_json(socials) AS socials, to_json(emails) AS emails,
       to_json(phones) AS phones, to_json(brand) AS brand, to_json(addresses) AS addresses,
       geometry, to_json(sources) AS sources, operating_status
FROM place_releases
WHERE release = (SELECT max(release) FROM place_releases)
  AND bbox.xmin >= -74.2591e0 AND bbox.ymin >= 40.4774e0
  AND bbox.xmax <= -73.7003e0 AND bbox.ymax <= 40.9176e0
