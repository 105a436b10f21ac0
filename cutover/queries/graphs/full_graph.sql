-- uses: load_plan, typed_edges
SELECT 'vertex' AS kind, type, name, NULL AS target, * EXCLUDE (type, name, status) FROM load_plan
UNION ALL BY NAME
SELECT 'edge' AS kind, type, source AS name, target FROM typed_edges
