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
fitted AS (
    SELECT f.*, CASE WHEN v.category IS NOT NULL THEN f.category_primary ELSE 'other' END AS category_simple
    FROM feats f LEFT JOIN vocab v ON f.category_primary = v.category
),
matrix AS (
    SELECT id, has_website, has_social, has_phone, contact_depth, is_brand, confidence, num_sources, source_has_msft, is_cross_verified, days_since_latest_update, avg_days_since_update, has_facebook, has_instagram, has_conflicting_websites, len_socials, cat_is_unknown, delta_confidence, delta_num_websites, delta_num_socials, delta_num_phones, has_lost_website, has_gained_website, has_lost_social, has_gained_social, has_lost_phone, has_gained_phone, delta_total_contact, has_any_loss, category_simple, label::INT AS open
    FROM fitted WHERE label IS NOT NULL
),
means AS (SELECT 'has_website' AS feature, avg(has_website) FILTER (WHERE open = 1) AS open_mean, avg(has_website) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_social' AS feature, avg(has_social) FILTER (WHERE open = 1) AS open_mean, avg(has_social) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_phone' AS feature, avg(has_phone) FILTER (WHERE open = 1) AS open_mean, avg(has_phone) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'contact_depth' AS feature, avg(contact_depth) FILTER (WHERE open = 1) AS open_mean, avg(contact_depth) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'is_brand' AS feature, avg(is_brand) FILTER (WHERE open = 1) AS open_mean, avg(is_brand) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'confidence' AS feature, avg(confidence) FILTER (WHERE open = 1) AS open_mean, avg(confidence) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'num_sources' AS feature, avg(num_sources) FILTER (WHERE open = 1) AS open_mean, avg(num_sources) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'source_has_msft' AS feature, avg(source_has_msft) FILTER (WHERE open = 1) AS open_mean, avg(source_has_msft) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'is_cross_verified' AS feature, avg(is_cross_verified) FILTER (WHERE open = 1) AS open_mean, avg(is_cross_verified) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'days_since_latest_update' AS feature, avg(days_since_latest_update) FILTER (WHERE open = 1) AS open_mean, avg(days_since_latest_update) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'avg_days_since_update' AS feature, avg(avg_days_since_update) FILTER (WHERE open = 1) AS open_mean, avg(avg_days_since_update) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_facebook' AS feature, avg(has_facebook) FILTER (WHERE open = 1) AS open_mean, avg(has_facebook) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_instagram' AS feature, avg(has_instagram) FILTER (WHERE open = 1) AS open_mean, avg(has_instagram) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_conflicting_websites' AS feature, avg(has_conflicting_websites) FILTER (WHERE open = 1) AS open_mean, avg(has_conflicting_websites) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'len_socials' AS feature, avg(len_socials) FILTER (WHERE open = 1) AS open_mean, avg(len_socials) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'cat_is_unknown' AS feature, avg(cat_is_unknown) FILTER (WHERE open = 1) AS open_mean, avg(cat_is_unknown) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'delta_confidence' AS feature, avg(delta_confidence) FILTER (WHERE open = 1) AS open_mean, avg(delta_confidence) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'delta_num_websites' AS feature, avg(delta_num_websites) FILTER (WHERE open = 1) AS open_mean, avg(delta_num_websites) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'delta_num_socials' AS feature, avg(delta_num_socials) FILTER (WHERE open = 1) AS open_mean, avg(delta_num_socials) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'delta_num_phones' AS feature, avg(delta_num_phones) FILTER (WHERE open = 1) AS open_mean, avg(delta_num_phones) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_lost_website' AS feature, avg(has_lost_website) FILTER (WHERE open = 1) AS open_mean, avg(has_lost_website) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_gained_website' AS feature, avg(has_gained_website) FILTER (WHERE open = 1) AS open_mean, avg(has_gained_website) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_lost_social' AS feature, avg(has_lost_social) FILTER (WHERE open = 1) AS open_mean, avg(has_lost_social) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_gained_social' AS feature, avg(has_gained_social) FILTER (WHERE open = 1) AS open_mean, avg(has_gained_social) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_lost_phone' AS feature, avg(has_lost_phone) FILTER (WHERE open = 1) AS open_mean, avg(has_lost_phone) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_gained_phone' AS feature, avg(has_gained_phone) FILTER (WHERE open = 1) AS open_mean, avg(has_gained_phone) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'delta_total_contact' AS feature, avg(delta_total_contact) FILTER (WHERE open = 1) AS open_mean, avg(delta_total_contact) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
UNION ALL
SELECT 'has_any_loss' AS feature, avg(has_any_loss) FILTER (WHERE open = 1) AS open_mean, avg(has_any_loss) FILTER (WHERE open = 0) AS closed_mean, count(*) FILTER (WHERE open = 1)::BIGINT AS open_rows, count(*) FILTER (WHERE open = 0)::BIGINT AS closed_rows FROM matrix
)

SELECT feature, open_mean, closed_mean, open_mean - closed_mean AS difference, open_rows, closed_rows FROM means
