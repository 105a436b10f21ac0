-- The true counts that approx_source_reach estimates.
-- uses: links, product_consumers
SELECT own.source, count(DISTINCT consumer) AS n_consumers,
       count(DISTINCT other.source) - 1 AS n_other_sources
FROM links own JOIN links other USING (id_product) LEFT JOIN product_consumers USING (id_product)
GROUP BY own.source
