-- uses: draft_dependencies
SELECT template_id, 'vertex' AS kind, 'TASK' AS type, id_task AS name, NULL AS target,
       concat_ws(chr(10), 'ID: ' || id_task, 'Description: ' || coalesce(description, 'None'),
                 'Type: ' || coalesce(type_task, 'None')) AS title,
       'box' AS shape,
       CASE type_task WHEN 'SOURCE' THEN '#fbed8f' WHEN 'PRODUCT' THEN '#8962ad' END AS color,
       true AS shadow, description AS label
FROM draft_steps
WHERE id_task IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY template_id, id_task ORDER BY step_no) = 1
UNION ALL BY NAME
SELECT template_id, 'edge' AS kind, 'TASK_DEPENDENCY' AS type,
       prerequisite AS name, id_task AS target
FROM draft_dependencies
