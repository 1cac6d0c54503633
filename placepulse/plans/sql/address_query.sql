WITH first AS (
    SELECT id, release, addresses[1] AS a FROM place_releases
)
SELECT id, release,
       CASE WHEN a IS NULL OR (a.freeform IS NULL AND a.locality IS NULL AND a.country IS NULL) THEN NULL
            ELSE concat_ws(', ', a.freeform, a.locality, a.country) END AS query
FROM first
