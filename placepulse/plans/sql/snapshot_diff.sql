WITH cur AS (
    SELECT max(release) AS r FROM place_releases
), prv AS (
    SELECT max(release) AS r FROM place_releases WHERE release < (SELECT r FROM cur)
), p AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM prv) AND id IS NOT NULL
), c AS (
    SELECT * FROM place_releases WHERE release = (SELECT r FROM cur) AND id IS NOT NULL
)
SELECT coalesce(c.id, p.id) AS id,
       coalesce(c.names, p.names) AS names,
       coalesce(c.categories, p.categories) AS categories,
       c.confidence AS confidence,
       coalesce(c.websites, p.websites) AS websites,
       coalesce(c.socials, p.socials) AS socials,
       coalesce(c.emails, p.emails) AS emails,
       coalesce(c.phones, p.phones) AS phones,
       coalesce(c.brand, p.brand) AS brand,
       coalesce(c.addresses, p.addresses) AS addresses,
       coalesce(c.sources, p.sources) AS sources,
       c.operating_status AS operating_status,
       CASE WHEN c.id IS NOT NULL THEN 1 ELSE 0 END AS in_current,
       p.names AS base_names, p.categories AS base_categories, p.confidence AS base_confidence,
       p.websites AS base_websites, p.socials AS base_socials, p.emails AS base_emails,
       p.phones AS base_phones, p.brand AS base_brand, p.addresses AS base_addresses,
       p.sources AS base_sources
FROM p FULL OUTER JOIN c ON p.id = c.id
