-- uses: dependency_states
SELECT id_task, status, count(*) AS n_prerequisites,
       count(*) FILTER (prerequisite_status <> 'done') AS n_open,
       count(*) FILTER (prerequisite_status = 'committed') AS n_committed,
       min(prerequisite) FILTER (prerequisite_status <> 'done') AS first_blocker
FROM dependency_states
WHERE status <> 'done'
GROUP BY id_task, status
HAVING n_open > 0
