-- Who uses which product.
SELECT DISTINCT id_product,
       regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS consumer
FROM (SELECT id_product, unnest(string_split(consumers, '|')) AS piece FROM product_catalog)
WHERE id_product IS NOT NULL AND consumer <> ''
