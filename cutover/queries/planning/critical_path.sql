-- uses: task_waves
WITH RECURSIVE last_tasks AS (
    SELECT worked_on AS id_product, id_task, wave
    FROM task_waves JOIN tasks USING (id_task)
    WHERE type_task = 'PRODUCT'
    QUALIFY row_number() OVER (PARTITION BY worked_on ORDER BY wave DESC NULLS FIRST, id_task) = 1
),
steps_back AS (
    SELECT d.id_task, first(prerequisite ORDER BY wave DESC, prerequisite) AS prerequisite
    FROM open_dependencies d JOIN task_waves w ON w.id_task = d.prerequisite
    GROUP BY d.id_task
),
chains(id_product, id_task, ids) AS (
    SELECT id_product, id_task, [id_task] FROM last_tasks WHERE wave IS NOT NULL
    UNION ALL
    SELECT id_product, prerequisite, list_prepend(prerequisite, ids)
    FROM chains JOIN steps_back USING (id_task)
)
SELECT last_tasks.id_product, wave AS n_tasks, array_to_string(ids, '|') AS chain
FROM last_tasks LEFT JOIN chains ON chains.id_product = last_tasks.id_product AND len(ids) = wave
