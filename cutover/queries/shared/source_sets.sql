-- Each distinct set of sources, with the products that have it.
-- uses: links
SELECT members, count(*) AS n_products, min(id_product) AS first_product
FROM (SELECT id_product, list(source ORDER BY source) AS members FROM links GROUP BY id_product)
GROUP BY members
