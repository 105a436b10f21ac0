-- uses: drawn_vertices, typed_edges
SELECT 'vertex' AS kind, type, name, NULL AS target, title, shape, color, shadow FROM drawn_vertices
UNION ALL BY NAME
SELECT 'edge' AS kind, type, source AS name, target FROM typed_edges
