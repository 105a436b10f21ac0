-- uses: product_sources
SELECT DISTINCT source_systems FROM product_sources
