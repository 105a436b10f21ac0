-- uses: full_view, task_states
WITH shown AS (
    SELECT 'TASK' AS type, id_task AS name, coalesce(reported, nullif(status, 'waiting')) AS status
    FROM task_states
)
SELECT kind, type, name, target,
       if(type = 'TASK', title || chr(10) || 'Status: ' || coalesce(status, 'None'), title)
           AS title,
       shape,
       CASE WHEN type <> 'TASK' THEN color
            WHEN status = 'done' THEN 'limegreen'
            WHEN status = 'committed' THEN 'royalblue'
            WHEN status = 'ready' THEN 'violet'
            ELSE 'darkgrey' END AS color,
       shadow, status
FROM full_view LEFT JOIN shown USING (type, name)
