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
           CASE WHEN brand IS NULL OR regexp_replace(brand, '^\s+|\s+$', '', 'g') IN ('', 'null', '[]') THEN 0 ELSE 1 END AS is_brand,
           coalesce(conf_raw, coalesce(base_raw, 0.0e0)) AS confidence,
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
           coalesce(conf_raw, coalesce(base_raw, 0.0e0)) - coalesce(base_raw, 0.0e0) AS delta_confidence,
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
           CASE WHEN f.avg_days_since_update + 1 <> 0 THEN f.delta_confidence / (f.avg_days_since_update + 1.0e0) END AS confidence_momentum,
           ln(1.0e0 + least(greatest(f.days_since_latest_update, 0), 9999)) AS log_days_since_update,
           (least(greatest(f.days_since_latest_update, 0), 9999) > 180)::INT AS is_stale_6mo,
           (least(greatest(f.days_since_latest_update, 0), 9999) > 365)::INT AS is_stale_1yr,
           (least(greatest(f.days_since_latest_update, 0), 9999) > 730)::INT AS is_stale_2yr,
           CASE WHEN least(greatest(f.days_since_latest_update, 0), 9999) <= 90 THEN 0
                WHEN least(greatest(f.days_since_latest_update, 0), 9999) <= 365 THEN 1
                WHEN least(greatest(f.days_since_latest_update, 0), 9999) <= 730 THEN 2 ELSE 3 END AS recency_bucket,
           f.is_brand * (least(greatest(f.days_since_latest_update, 0), 9999) > 365)::INT AS brand_x_stale,
           (1 - f.is_brand) * (least(greatest(f.days_since_latest_update, 0), 9999) > 180)::INT AS nonbrand_stale_risk
    FROM feats f LEFT JOIN vocab v ON f.category_primary = v.category
    LEFT JOIN rates r ON f.category_primary = r.category_primary
    CROSS JOIN component k
),
matrix AS (
    SELECT id, confidence, is_brand, num_sources, source_has_msft, is_cross_verified, has_website, has_social, has_phone, contact_depth, cat_is_unknown, category_churn_risk, delta_confidence, delta_num_socials, delta_total_contact, has_gained_social, has_lost_social, has_any_loss, recency_pca, recency_x_loss, recency_x_social_loss, zombie_score, decay_velocity, confidence_momentum, digital_congruence, log_days_since_update, is_stale_6mo, is_stale_1yr, is_stale_2yr, recency_bucket, brand_x_stale, nonbrand_stale_risk, category_simple, label::INT AS open
    FROM fitted WHERE label IS NOT NULL
),
corrs AS (SELECT 'confidence' AS feature_a, 'is_brand' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, is_brand::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND is_brand IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'num_sources' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, num_sources::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND num_sources IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'source_has_msft' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, source_has_msft::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND source_has_msft IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'is_cross_verified' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, is_cross_verified::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND is_cross_verified IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_website' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_website::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_website IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE confidence IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'num_sources' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, num_sources::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND num_sources IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'source_has_msft' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, source_has_msft::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND source_has_msft IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'is_cross_verified' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, is_cross_verified::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND is_cross_verified IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_website' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_website::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_website IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_brand' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_brand::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE is_brand IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'source_has_msft' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, source_has_msft::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND source_has_msft IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'is_cross_verified' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, is_cross_verified::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND is_cross_verified IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_website' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_website::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_website IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'num_sources' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT num_sources::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE num_sources IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'is_cross_verified' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, is_cross_verified::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND is_cross_verified IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_website' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_website::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_website IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'source_has_msft' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT source_has_msft::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE source_has_msft IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_website' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_website::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_website IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_cross_verified' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_cross_verified::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE is_cross_verified IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'has_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, has_social::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND has_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_website' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_website::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_website IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'has_phone' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, has_phone::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND has_phone IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_social' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_social::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_social IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'contact_depth' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, contact_depth::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND contact_depth IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_phone' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_phone::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_phone IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'cat_is_unknown' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, cat_is_unknown::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND cat_is_unknown IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'contact_depth' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT contact_depth::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE contact_depth IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'category_churn_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, category_churn_risk::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND category_churn_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'cat_is_unknown' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT cat_is_unknown::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE cat_is_unknown IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'delta_confidence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, delta_confidence::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND delta_confidence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'category_churn_risk' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT category_churn_risk::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE category_churn_risk IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'delta_num_socials' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, delta_num_socials::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND delta_num_socials IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_confidence' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_confidence::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE delta_confidence IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'delta_total_contact' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, delta_total_contact::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND delta_total_contact IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_num_socials' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_num_socials::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE delta_num_socials IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'has_gained_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, has_gained_social::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND has_gained_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'delta_total_contact' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT delta_total_contact::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE delta_total_contact IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'has_lost_social' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, has_lost_social::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND has_lost_social IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_gained_social' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_gained_social::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_gained_social IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'has_any_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, has_any_loss::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND has_any_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_lost_social' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_lost_social::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_lost_social IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'recency_pca' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, recency_pca::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND recency_pca IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'has_any_loss' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT has_any_loss::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE has_any_loss IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'recency_x_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, recency_x_loss::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND recency_x_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_pca' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_pca::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE recency_pca IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'recency_x_social_loss' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, recency_x_social_loss::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND recency_x_social_loss IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_loss' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_loss::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE recency_x_loss IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'zombie_score' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, zombie_score::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND zombie_score IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_x_social_loss' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_x_social_loss::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE recency_x_social_loss IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'decay_velocity' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, decay_velocity::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND decay_velocity IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'zombie_score' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT zombie_score::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE zombie_score IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'confidence_momentum' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, confidence_momentum::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND confidence_momentum IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'decay_velocity' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT decay_velocity::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE decay_velocity IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'digital_congruence' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, digital_congruence::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND digital_congruence IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'confidence_momentum' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT confidence_momentum::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE confidence_momentum IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'log_days_since_update' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, log_days_since_update::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND log_days_since_update IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'digital_congruence' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT digital_congruence::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE digital_congruence IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'is_stale_6mo' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, is_stale_6mo::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND is_stale_6mo IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'log_days_since_update' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT log_days_since_update::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE log_days_since_update IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_6mo' AS feature_a, 'is_stale_1yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_6mo::DOUBLE AS a, is_stale_1yr::DOUBLE AS b FROM matrix WHERE is_stale_6mo IS NOT NULL AND is_stale_1yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_6mo' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_6mo::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE is_stale_6mo IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_6mo' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_6mo::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE is_stale_6mo IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_6mo' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_6mo::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE is_stale_6mo IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_6mo' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_6mo::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE is_stale_6mo IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_1yr' AS feature_a, 'is_stale_2yr' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_1yr::DOUBLE AS a, is_stale_2yr::DOUBLE AS b FROM matrix WHERE is_stale_1yr IS NOT NULL AND is_stale_2yr IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_1yr' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_1yr::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE is_stale_1yr IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_1yr' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_1yr::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE is_stale_1yr IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_1yr' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_1yr::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE is_stale_1yr IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_2yr' AS feature_a, 'recency_bucket' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_2yr::DOUBLE AS a, recency_bucket::DOUBLE AS b FROM matrix WHERE is_stale_2yr IS NOT NULL AND recency_bucket IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_2yr' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_2yr::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE is_stale_2yr IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'is_stale_2yr' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT is_stale_2yr::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE is_stale_2yr IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_bucket' AS feature_a, 'brand_x_stale' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_bucket::DOUBLE AS a, brand_x_stale::DOUBLE AS b FROM matrix WHERE recency_bucket IS NOT NULL AND brand_x_stale IS NOT NULL)) AS correlation
UNION ALL
SELECT 'recency_bucket' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT recency_bucket::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE recency_bucket IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
UNION ALL
SELECT 'brand_x_stale' AS feature_a, 'nonbrand_stale_risk' AS feature_b, (SELECT CASE WHEN stddev_samp(a) * stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END FROM (SELECT brand_x_stale::DOUBLE AS a, nonbrand_stale_risk::DOUBLE AS b FROM matrix WHERE brand_x_stale IS NOT NULL AND nonbrand_stale_risk IS NOT NULL)) AS correlation
)

SELECT feature_a, feature_b, correlation FROM corrs
WHERE correlation IS NOT NULL AND NOT isnan(correlation) AND abs(correlation) > 0.9e0
