-- uses: load_plan, dependencies
SELECT 'vertex' AS kind, name, NULL AS target, description, type_task, worked_on, status
FROM load_plan
WHERE type = 'TASK'
UNION ALL BY NAME
SELECT 'edge' AS kind, prerequisite AS name, id_task AS target FROM dependencies
