-- For each requested name, all that leads to it and the edges among those.
-- uses: requested_roots, typed_edges, load_plan, drawn_vertices
WITH RECURSIVE reached(root, type, name) AS (
    SELECT root, type, root FROM requested_roots WHERE view_kind = 'PRODUCT'
    UNION
    SELECT r.root, e.source_type, e.source
    FROM reached r JOIN typed_edges e ON e.target_type = r.type AND e.target = r.name
)
SELECT root, 'vertex' AS kind, type, name, NULL AS target,
       if(type = 'TASK', title || chr(10) || 'Status: ' || coalesce(status, 'None'), title)
           AS title,
       shape,
       CASE WHEN type <> 'TASK' THEN color
            WHEN status = 'done' THEN 'limegreen'
            WHEN status = 'committed' THEN 'royalblue'
            WHEN status = 'ready' THEN 'violet'
            ELSE 'darkgrey' END AS color,
       shadow, status
FROM reached JOIN drawn_vertices USING (type, name) JOIN load_plan USING (type, name)
UNION ALL BY NAME
SELECT a.root, 'edge' AS kind, e.type, e.source AS name, e.target
FROM typed_edges e
JOIN reached a ON a.type = e.source_type AND a.name = e.source
JOIN reached b ON b.type = e.target_type AND b.name = e.target AND b.root = a.root
