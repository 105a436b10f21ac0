-- uses: source_sets
SELECT array_to_string(members, '|') AS sources, len(members) AS n_sources,
       n_products, first_product
FROM source_sets
WHERE n_products > 1
