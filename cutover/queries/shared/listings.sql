-- Catalogue rows with an id, once per source that they list.
SELECT id_product, scrum_team,
       regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS source
FROM (SELECT *, unnest(string_split(source_systems, '|')) AS piece FROM product_catalog)
WHERE id_product IS NOT NULL
