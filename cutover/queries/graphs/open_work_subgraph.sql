-- uses: task_states, export_graph
WITH kept AS (
    SELECT 'TASK' AS type, id_task AS name FROM task_states WHERE status <> 'done'
    UNION
    SELECT type_task, worked_on FROM task_states WHERE status <> 'done'
)
SELECT 'vertex' AS kind, type, name, NULL AS target FROM kept
UNION ALL
SELECT 'edge', e.type, e.source, e.target
FROM export_graph e
JOIN kept a ON a.name = e.source AND a.type = if(e.type LIKE 'SOURCE%', 'SOURCE', 'TASK')
JOIN kept b ON b.name = e.target AND b.type = if(e.type LIKE '%PRODUCT%', 'PRODUCT', 'TASK')
