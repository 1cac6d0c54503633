WITH decoded AS (
    SELECT id, label, brand,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS conf_raw,
           CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END AS base_raw,
           CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN list_transform(json_extract(websites, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS w, CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN list_transform(json_extract(socials, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS s, CASE WHEN json_valid(phones) AND json_type(phones) = 'ARRAY' THEN list_transform(json_extract(phones, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS p,
           len(CASE WHEN json_valid(emails) AND json_type(emails) = 'ARRAY' THEN list_transform(json_extract(emails, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END) AS e,
           len(CASE WHEN json_valid(base_websites) AND json_type(base_websites) = 'ARRAY' THEN list_transform(json_extract(base_websites, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END) AS bw, len(CASE WHEN json_valid(base_socials) AND json_type(base_socials) = 'ARRAY' THEN list_transform(json_extract(base_socials, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END) AS bs, len(CASE WHEN json_valid(base_phones) AND json_type(base_phones) = 'ARRAY' THEN list_transform(json_extract(base_phones, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END) AS bp,
           CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN list_transform(json_extract(sources, '$[*]'), lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(dataset := CASE WHEN json_type(json_extract(e, '$.dataset')) = 'VARCHAR' THEN json_extract_string(e, '$.dataset') END, update_time := CASE WHEN json_type(json_extract(e, '$.update_time')) = 'VARCHAR' THEN json_extract_string(e, '$.update_time') END) END) ELSE [] END AS src,
           CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown' WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown' WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL ELSE json_extract_string(categories, '$.primary') END AS category_primary
    FROM labelled_pairs
    UNION ALL
    SELECT id, open AS label, brand,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS conf_raw,
           NULL::DOUBLE AS base_raw,
           CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN list_transform(json_extract(websites, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS w, CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN list_transform(json_extract(socials, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS s, CASE WHEN json_valid(phones) AND json_type(phones) = 'ARRAY' THEN list_transform(json_extract(phones, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) ELSE []::VARCHAR[] END AS p,
           coalesce(trunc(CASE WHEN isnan(emails) THEN NULL ELSE emails END), 0)::BIGINT AS e,
           0 AS bw, 0 AS bs, 0 AS bp,
           CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN list_transform(json_extract(sources, '$[*]'), lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(dataset := CASE WHEN json_type(json_extract(e, '$.dataset')) = 'VARCHAR' THEN json_extract_string(e, '$.dataset') END, update_time := CASE WHEN json_type(json_extract(e, '$.update_time')) = 'VARCHAR' THEN json_extract_string(e, '$.update_time') END) END) ELSE [] END AS src,
           CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'OBJECT' THEN 'unknown' WHEN json_extract(categories, '$.primary') IS NULL THEN 'unknown' WHEN json_type(json_extract(categories, '$.primary')) = 'NULL' THEN NULL ELSE json_extract_string(categories, '$.primary') END AS category_primary
    FROM unpaired_labels
),
rowfeat AS (
    SELECT id, label, category_primary,
           (len(w) > 0)::INT AS has_website, (len(s) > 0)::INT AS has_social, (len(p) > 0)::INT AS has_phone,
           (len(w) + len(s) + e)::INT AS contact_depth,
           CASE WHEN brand IS NULL OR brand IN ('', 'null', '[]') THEN 0 ELSE 1 END AS is_brand,
           coalesce(conf_raw, 0.0e0) AS confidence,
           len(src)::INT AS num_sources,
           (len(list_filter(src, lambda x: lower(x.dataset) IN ('microsoft', 'msft'))) > 0)::INT AS source_has_msft,
           (len(src) > 1)::INT AS is_cross_verified,
           coalesce(list_min(list_filter(list_transform(src, lambda x: CASE WHEN regexp_full_match(split_part(x.update_time, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN date_diff('day', try_strptime(split_part(x.update_time, 'T', 1), '%Y-%m-%d')::DATE, DATE '2026-02-04') END), lambda a: a IS NOT NULL)), 9999)::INT AS days_since_latest_update,
           coalesce(list_avg(list_filter(list_transform(src, lambda x: CASE WHEN regexp_full_match(split_part(x.update_time, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN date_diff('day', try_strptime(split_part(x.update_time, 'T', 1), '%Y-%m-%d')::DATE, DATE '2026-02-04') END), lambda a: a IS NOT NULL)), 9999.0e0) AS avg_days_since_update,
           (len(list_filter(s, lambda x: x IS NOT NULL AND contains(lower(x), 'facebook.com'))) > 0)::INT AS has_facebook,
           (len(list_filter(s, lambda x: x IS NOT NULL AND contains(lower(x), 'instagram.com'))) > 0)::INT AS has_instagram,
           (len(list_distinct(list_transform(list_filter(w, lambda u: u IS NOT NULL), lambda u: regexp_replace(regexp_replace(replace(replace(replace(u, 'http://', ''), 'https://', ''), 'www.', ''), '^\s+|\s+$', '', 'g'), '^/+|/+$', '', 'g')))) > 1)::INT AS has_conflicting_websites,
           len(s)::INT AS len_socials,
           CASE WHEN category_primary = 'unknown' THEN 1 ELSE 0 END AS cat_is_unknown,
           coalesce(conf_raw, 0.0e0) - coalesce(base_raw, 0.0e0) AS delta_confidence,
           (len(w) - bw)::INT AS delta_num_websites,
           (len(s) - bs)::INT AS delta_num_socials,
           (len(p) - bp)::INT AS delta_num_phones,
           CASE WHEN len(w) > 0 AND len(s) > 0 AND lower(split_part(split_part(replace(replace(replace(w[1], 'http://', ''), 'https://', ''), 'www.', ''), '/', 1), '.', 1)) IS NOT NULL
                 AND len(list_filter(s, lambda x: x IS NOT NULL AND contains(lower(x), lower(split_part(split_part(replace(replace(replace(w[1], 'http://', ''), 'https://', ''), 'www.', ''), '/', 1), '.', 1))))) > 0
                THEN 1 ELSE 0 END AS digital_congruence
    FROM decoded
),
feats AS (
    SELECT *,
           (delta_num_websites < 0)::INT AS has_lost_website, (delta_num_websites > 0)::INT AS has_gained_website,
           (delta_num_socials < 0)::INT AS has_lost_social, (delta_num_socials > 0)::INT AS has_gained_social,
           (delta_num_phones < 0)::INT AS has_lost_phone, (delta_num_phones > 0)::INT AS has_gained_phone,
           (delta_num_websites + delta_num_socials + delta_num_phones)::INT AS delta_total_contact,
           (delta_num_websites < 0 OR delta_num_socials < 0 OR delta_num_phones < 0)::INT AS has_any_loss
    FROM rowfeat
),
vocab AS (
    SELECT category FROM (
        SELECT category, row_number() OVER (ORDER BY places DESC, category) AS r
        FROM (SELECT category_primary AS category, count(*) AS places FROM feats
              WHERE category_primary IS NOT NULL GROUP BY 1)
    ) WHERE r <= 20 AND category <> 'unknown'
),
rates AS (
    SELECT category_primary, 1.0e0 - avg(label) AS rate FROM feats
    WHERE category_primary IS NOT NULL GROUP BY category_primary HAVING count(label) >= 10
),
moments AS (
    SELECT avg(x) AS mx, avg(y) AS my, coalesce(var_samp(x), 0) AS vx, coalesce(var_samp(y), 0) AS vy,
           coalesce(covar_samp(x, y), 0) AS c
    FROM (SELECT days_since_latest_update * 1.0e0 AS x, avg_days_since_update AS y FROM feats)
),
component AS (
    SELECT mx, my, CASE WHEN a1 < 0 OR (a1 = 0 AND b1 < 0) THEN -a1 ELSE a1 END AS a,
           CASE WHEN a1 < 0 OR (a1 = 0 AND b1 < 0) THEN -b1 ELSE b1 END AS b
    FROM (SELECT *, a0 / sqrt(a0 * a0 + b0 * b0) AS a1, b0 / sqrt(a0 * a0 + b0 * b0) AS b1
          FROM (SELECT *, CASE WHEN c <> 0 THEN big - vy WHEN vx >= vy THEN 1.0e0 ELSE 0.0e0 END AS a0,
                          CASE WHEN c <> 0 THEN c WHEN vx >= vy THEN 0.0e0 ELSE 1.0e0 END AS b0
                FROM (SELECT *, (vx + vy) / 2 + sqrt(((vx - vy) / 2) * ((vx - vy) / 2) + c * c) AS big FROM moments)))
),
fitted AS (
    SELECT f.*, CASE WHEN v.category IS NOT NULL THEN f.category_primary ELSE 'other' END AS category_simple,
           coalesce(r.rate, (SELECT median(rate) FROM rates)) AS category_churn_risk,
           k.a * (f.days_since_latest_update - k.mx) + k.b * (f.avg_days_since_update - k.my) AS recency_pca,
           f.days_since_latest_update * 1.0e0 * f.has_any_loss AS recency_x_loss,
           f.days_since_latest_update * 1.0e0 * f.has_lost_social AS recency_x_social_loss,
           CASE WHEN f.avg_days_since_update + 1 <> 0 THEN f.num_sources / (f.avg_days_since_update + 1.0e0) END AS zombie_score,
           CASE WHEN f.avg_days_since_update + 1 <> 0 THEN f.delta_total_contact / (f.avg_days_since_update + 1.0e0) END AS decay_velocity,
           CASE WHEN f.avg_days_since_update + 1 <> 0 THEN f.delta_confidence / (f.avg_days_since_update + 1.0e0) END AS confidence_momentum
    FROM feats f LEFT JOIN vocab v ON f.category_primary = v.category
    LEFT JOIN rates r ON f.category_primary = r.category_primary
    CROSS JOIN component k
),
matrix AS (
    SELECT id, confidence, is_brand, num_sources, source_has_msft, is_cross_verified, has_website, has_social, has_phone, contact_depth, cat_is_unknown, category_churn_risk, delta_confidence, delta_num_socials, delta_total_contact, has_gained_social, has_lost_social, has_any_loss, recency_pca, recency_x_loss, recency_x_social_loss, zombie_score, decay_velocity, confidence_momentum, digital_congruence, category_simple, label::INT AS open
    FROM fitted WHERE label IS NOT NULL
)
SELECT * FROM matrix
