-- uses: export_graph, normalize_register
WITH both_catalogs AS (FROM product_catalog UNION ALL FROM normalize_register),
extended AS (WITH product_catalog AS (FROM both_catalogs) FROM ({{export_graph}}))
SELECT extended.*, stored.type IS NULL AS is_new
FROM extended LEFT JOIN export_graph stored USING (type, source, target)
