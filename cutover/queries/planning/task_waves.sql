-- A task is placed as soon as all its open prerequisites are; one behind a cycle never is.
-- uses: open_dependencies
WITH RECURSIVE placed(id_task, wave) USING KEY (id_task) AS (
    SELECT id_task, 1 FROM task_states ANTI JOIN open_dependencies USING (id_task)
    UNION ALL
    SELECT d.id_task, max(earlier.wave) + 1
    FROM open_dependencies d LEFT JOIN recurring.placed earlier ON earlier.id_task = d.prerequisite
    WHERE d.id_task IN (
        SELECT e.id_task FROM placed JOIN open_dependencies e ON e.prerequisite = placed.id_task
    )
    GROUP BY d.id_task
    HAVING count(earlier.wave) = count(*)
)
SELECT id_task, status, wave
FROM task_states LEFT JOIN placed USING (id_task)
WHERE status <> 'done'
