-- uses: links, products
WITH list_sizes AS (SELECT id_product, count(*) AS n_sources FROM links GROUP BY id_product)
SELECT source, count(DISTINCT id_product) AS n_products,
       count(DISTINCT id_product) FILTER (n_sources = 1) AS n_exclusive,
       count(DISTINCT scrum_team) AS n_teams,
       100.0 * n_products / (SELECT count(*) FROM products) AS pct_products,
       rank() OVER (ORDER BY n_products DESC) AS usage_rank
FROM listings JOIN list_sizes USING (id_product)
GROUP BY source
