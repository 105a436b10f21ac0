-- uses: links
WITH used AS (SELECT *, count(*) OVER (PARTITION BY source) AS n FROM links)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       n_shared / (n_a + n_b - n_shared) AS jaccard
FROM used a JOIN used b ON a.id_product = b.id_product AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
