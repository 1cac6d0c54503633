SELECT id, release, bbox.xmin AS xmin, bbox.ymin AS ymin, bbox.xmax AS xmax, bbox.ymax AS ymax
FROM place_releases
WHERE bbox.xmin >= -74.2591e0 AND bbox.ymin >= 40.4774e0
  AND bbox.xmax <= -73.7003e0 AND bbox.ymax <= 40.9176e0
