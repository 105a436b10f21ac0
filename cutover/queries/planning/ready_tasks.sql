-- uses: task_states
SELECT id_task, description, type_task, worked_on, reported IS NULL AS derived, scrum_team,
       (SELECT count(*) FROM dependencies WHERE prerequisite = task.id_task) AS n_dependents
FROM task_states task
WHERE status = 'ready'
