WITH releases AS (
    SELECT release, row_number() OVER (ORDER BY release) AS step
    FROM (SELECT DISTINCT release FROM place_releases)
), states AS (
    SELECT p.id, r.step, bool_or(p.operating_status IS DISTINCT FROM 'closed') AS open
    FROM place_releases p JOIN releases r ON p.release = r.release
    GROUP BY p.id, r.step
)
SELECT s.id, r.release AS closed_release,
       CASE WHEN n.id IS NULL THEN 'vanished' ELSE 'status' END AS reason,
       (SELECT min(r2.release) FROM states s2 JOIN releases r2 ON s2.step = r2.step
        WHERE s2.id = s.id AND s2.open AND s2.step > s.step + 1) AS reopened_release
FROM states s
JOIN releases r ON r.step = s.step + 1
LEFT JOIN states n ON n.id = s.id AND n.step = s.step + 1
WHERE s.open AND NOT coalesce(n.open, false)
