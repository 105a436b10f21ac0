-- uses: dependency_states
SELECT id_task, status, prerequisite, prerequisite_status
FROM dependency_states
WHERE (status IN ('done', 'ready') AND prerequisite_status <> 'done')
   OR (status = 'committed' AND prerequisite_status NOT IN ('done', 'committed'))
