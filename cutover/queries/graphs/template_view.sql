SELECT 'vertex' AS kind, 'TASK' AS type, id_task AS name, NULL AS target,
       concat_ws(chr(10), 'ID: ' || id_task, 'Description: ' || coalesce(description, 'None'),
                 'Type: ' || type_task) AS title,
       'box' AS shape,
       CASE type_task WHEN 'SOURCE' THEN '#fbed8f' WHEN 'PRODUCT' THEN '#8962ad' END AS color,
       true AS shadow, description AS label
FROM task_template
UNION ALL BY NAME
SELECT 'edge' AS kind, 'TASK_DEPENDENCY' AS type, earlier.id_task AS name, step.id_task AS target
FROM task_template step
JOIN task_template earlier ON list_contains(step.depends_on, earlier.id_task)
