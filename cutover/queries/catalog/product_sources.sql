SELECT * EXCLUDE (piece) REPLACE (
    regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS source_systems
)
FROM (
    SELECT *, unnest(coalesce(string_split(source_systems, '|'), [NULL])) AS piece
    FROM product_catalog
)
