-- The dependencies between two tasks that are not done.
-- uses: dependency_states
SELECT prerequisite, id_task
FROM dependency_states
WHERE status <> 'done' AND prerequisite_status <> 'done'
