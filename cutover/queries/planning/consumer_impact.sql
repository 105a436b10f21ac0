-- uses: product_states, product_consumers
SELECT consumer, count(DISTINCT id_product) AS n_products,
       count(DISTINCT id_product) FILTER (NOT finished) AS n_unfinished,
       count(DISTINCT source) AS n_sources,
       count(DISTINCT source) FILTER (NOT finished) AS n_sources_unfinished
FROM product_consumers JOIN product_states USING (id_product) LEFT JOIN links USING (id_product)
GROUP BY consumer
