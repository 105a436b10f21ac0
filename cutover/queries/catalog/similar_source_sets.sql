-- Every two sets that have any source in common are compared.
-- uses: source_sets
WITH entries AS (
    SELECT first_product, len(members) AS n, unnest(members) AS source FROM source_sets
)
SELECT a.first_product AS product_a, b.first_product AS product_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM entries a JOIN entries b ON a.source = b.source AND a.first_product < b.first_product
GROUP BY a.first_product, b.first_product, a.n, b.n
HAVING jaccard >= 0.75
