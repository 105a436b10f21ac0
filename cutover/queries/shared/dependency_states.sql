-- Every dependency with the state of both its tasks.
-- uses: task_states
SELECT task.*, prerequisite, earlier.status AS prerequisite_status
FROM dependencies
JOIN task_states task USING (id_task)
JOIN task_states earlier ON earlier.id_task = prerequisite
