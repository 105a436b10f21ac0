-- uses: task_states
WITH lists AS (
    SELECT id_task, string_agg(prerequisite, '|' ORDER BY prerequisite) AS prerequisites
    FROM dependencies
    GROUP BY id_task
)
SELECT id_task, description, type_task, worked_on, related_to, status,
       coalesce(prerequisites, '') AS depends_on
FROM task_states LEFT JOIN lists USING (id_task)
