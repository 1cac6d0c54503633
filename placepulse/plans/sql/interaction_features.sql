WITH base AS (
    SELECT id,
           list_filter(list_transform(
               CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN json_extract(sources, '$[*]') END,
               lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.update_time')) = 'VARCHAR'
                    AND regexp_full_match(split_part(json_extract_string(e, '$.update_time'), 'T', 1),
                                          '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN date_diff('day',
                             try_strptime(split_part(json_extract_string(e, '$.update_time'), 'T', 1), '%Y-%m-%d')::DATE,
                             DATE '2026-02-04') END),
           lambda a: a IS NOT NULL) AS a,
           CASE WHEN json_valid(sources) AND json_type(sources) = 'ARRAY' THEN json_array_length(sources)::BIGINT ELSE 0 END AS num_sources,
           coalesce(CASE WHEN isnan(confidence) THEN NULL ELSE confidence END,
                    coalesce(CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END, 0.0e0))
           - coalesce(CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END, 0.0e0)
               AS delta_confidence,
           (CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN json_array_length(websites)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_websites) AND json_type(base_websites) = 'ARRAY' THEN json_array_length(base_websites)::BIGINT ELSE 0 END) AS w,
           (CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN json_array_length(socials)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_socials) AND json_type(base_socials) = 'ARRAY' THEN json_array_length(base_socials)::BIGINT ELSE 0 END) AS s,
           (CASE WHEN json_valid(phones) AND json_type(phones) = 'ARRAY' THEN json_array_length(phones)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_phones) AND json_type(base_phones) = 'ARRAY' THEN json_array_length(base_phones)::BIGINT ELSE 0 END) AS p
    FROM labelled_pairs
), rec AS (
    SELECT *, coalesce(list_min(a), 9999) AS latest, coalesce(list_avg(a), 9999.0e0) AS mean_age FROM base
)
SELECT id,
       latest * (w < 0 OR s < 0 OR p < 0)::INT * 1.0e0 AS recency_x_loss,
       latest * (s < 0)::INT * 1.0e0 AS recency_x_social_loss,
       CASE WHEN mean_age + 1 <> 0 THEN num_sources / (mean_age + 1.0e0) END AS zombie_score,
       CASE WHEN mean_age + 1 <> 0 THEN (w + s + p) / (mean_age + 1.0e0) END AS decay_velocity,
       CASE WHEN mean_age + 1 <> 0 THEN delta_confidence / (mean_age + 1.0e0) END AS confidence_momentum
FROM rec
