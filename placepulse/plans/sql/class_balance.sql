SELECT label, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM labelled_pairs
GROUP BY label
