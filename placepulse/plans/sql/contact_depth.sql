SELECT id, 'paired' AS origin,
       ((CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN json_array_length(websites)::BIGINT ELSE 0 END) + (CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN json_array_length(socials)::BIGINT ELSE 0 END) + (CASE WHEN json_valid(emails) AND json_type(emails) = 'ARRAY' THEN json_array_length(emails)::BIGINT ELSE 0 END))::INT AS contact_depth
FROM labelled_pairs
UNION ALL
SELECT id, 'unpaired' AS origin,
       ((CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN json_array_length(websites)::BIGINT ELSE 0 END) + (CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN json_array_length(socials)::BIGINT ELSE 0 END)
        + coalesce(CASE WHEN isnan(emails) THEN NULL ELSE trunc(emails) END, 0))::INT AS contact_depth
FROM unpaired_labels
