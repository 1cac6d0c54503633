WITH counts AS (
    SELECT id,
           coalesce(CASE WHEN isnan(confidence) THEN NULL ELSE confidence END,
                    coalesce(CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END, 0.0e0))
           - coalesce(CASE WHEN isnan(base_confidence) THEN NULL ELSE base_confidence END, 0.0e0)
               AS delta_confidence,
           (CASE WHEN json_valid(websites) AND json_type(websites) = 'ARRAY' THEN json_array_length(websites)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_websites) AND json_type(base_websites) = 'ARRAY' THEN json_array_length(base_websites)::BIGINT ELSE 0 END) AS w,
           (CASE WHEN json_valid(socials) AND json_type(socials) = 'ARRAY' THEN json_array_length(socials)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_socials) AND json_type(base_socials) = 'ARRAY' THEN json_array_length(base_socials)::BIGINT ELSE 0 END) AS s,
           (CASE WHEN json_valid(phones) AND json_type(phones) = 'ARRAY' THEN json_array_length(phones)::BIGINT ELSE 0 END) - (CASE WHEN json_valid(base_phones) AND json_type(base_phones) = 'ARRAY' THEN json_array_length(base_phones)::BIGINT ELSE 0 END) AS p
    FROM labelled_pairs
)
SELECT id, delta_confidence,
       w::INT AS delta_num_websites, s::INT AS delta_num_socials, p::INT AS delta_num_phones,
       (w < 0)::INT AS has_lost_website, (w > 0)::INT AS has_gained_website,
       (s < 0)::INT AS has_lost_social, (s > 0)::INT AS has_gained_social,
       (p < 0)::INT AS has_lost_phone, (p > 0)::INT AS has_gained_phone,
       (w + s + p)::INT AS delta_total_contact,
       (w < 0 OR s < 0 OR p < 0)::INT AS has_any_loss
FROM counts
