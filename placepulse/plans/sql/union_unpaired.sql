SELECT id, label, 'paired' AS origin,
       CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY'
                THEN list_transform(json_extract(websites, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS websites,
       CASE WHEN json_valid(base_websites) AND json_type(base_websites) = 'ARRAY'
                THEN list_transform(json_extract(base_websites, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS base_websites,
       (CASE WHEN json_valid(emails) AND json_type(emails) = 'ARRAY' THEN json_array_length(emails) ELSE 0 END)::INT
           AS emails_count
FROM labelled_pairs
UNION ALL
SELECT id, open AS label, 'unpaired' AS origin,
       CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY'
                THEN list_transform(json_extract(websites, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS websites,
       NULL::VARCHAR[] AS base_websites,
       CASE WHEN isnan(emails) THEN NULL ELSE trunc(emails) END::INT AS emails_count
FROM unpaired_labels
