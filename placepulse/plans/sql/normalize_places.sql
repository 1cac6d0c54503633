SELECT id,
       CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY'
                THEN list_transform(json_extract(websites, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS websites,
       CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY'
                THEN list_transform(json_extract(socials, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS socials,
       CASE WHEN json_valid(phones) AND json_type(phones) = 'ARRAY'
                THEN list_transform(json_extract(phones, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS phones,
       CASE WHEN json_valid(emails) AND json_type(emails) = 'ARRAY'
                THEN list_transform(json_extract(emails, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS emails,
       CASE WHEN json_valid(base_websites) AND json_type(base_websites) = 'ARRAY'
                THEN list_transform(json_extract(base_websites, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS base_websites,
       CASE WHEN json_valid(base_socials) AND json_type(base_socials) = 'ARRAY'
                THEN list_transform(json_extract(base_socials, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS base_socials,
       CASE WHEN json_valid(base_phones) AND json_type(base_phones) = 'ARRAY'
                THEN list_transform(json_extract(base_phones, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS base_phones,
       CASE WHEN json_valid(base_emails) AND json_type(base_emails) = 'ARRAY'
                THEN list_transform(json_extract(base_emails, '$[*]'),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
                ELSE []::VARCHAR[] END AS base_emails,
       CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY'
            THEN list_transform(json_extract(sources, '$[*]'),
                 lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(
                     dataset := CASE WHEN json_type(json_extract(e, '$.dataset')) = 'VARCHAR'
                                     THEN json_extract_string(e, '$.dataset') END,
                     update_time := CASE WHEN json_type(json_extract(e, '$.update_time')) = 'VARCHAR'
                                         THEN json_extract_string(e, '$.update_time') END) END)
            ELSE [] END AS sources,
       CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'missing'
            WHEN json_extract(categories, '$.primary') IS NULL THEN 'no_key'
            WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN 'null_primary'
            ELSE 'value' END AS category_state
FROM labelled_pairs
