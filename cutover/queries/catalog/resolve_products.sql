-- uses: products
WITH entries AS (
    SELECT id_product, count(*) AS n_rows,
           count(DISTINCT [name_product, status_product]) AS n_variants
    FROM product_catalog
    GROUP BY id_product
)
SELECT id_product, name_product, status_product, n_rows, n_variants,
       if(name_product <> '', count(*) OVER (PARTITION BY name_product) - 1, 0) AS n_namesakes
FROM products JOIN entries USING (id_product)
