SELECT id, geometry
FROM place_releases
WHERE release = (SELECT max(release) FROM place_releases)
  AND id IN (SELECT id FROM labelled_pairs)
