-- uses: tasks
SELECT id_task, description, type_task, worked_on FROM tasks
