-- uses: drawn_vertices
SELECT 'vertex' AS kind, type, name, NULL AS target, title, shape, color, shadow
FROM drawn_vertices
WHERE type <> 'TASK'
UNION ALL BY NAME
SELECT 'edge' AS kind, 'SOURCE_PRODUCT' AS type, source AS name, id_product AS target FROM links
