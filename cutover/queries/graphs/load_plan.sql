-- uses: tasks, latest_status
SELECT type_task AS type, worked_on AS name, name_product, status_product FROM owners
UNION ALL BY NAME
SELECT 'TASK' AS type, id_task AS name, description, type_task, worked_on, status
FROM tasks LEFT JOIN latest_status ON task = id_task
