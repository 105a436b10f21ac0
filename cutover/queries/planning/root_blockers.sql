-- uses: open_dependencies
WITH RECURSIVE behind(id_product, id_task, hops) USING KEY (id_product, id_task) AS (
    SELECT worked_on, id_task, 0 FROM task_states WHERE type_task = 'PRODUCT' AND status <> 'done'
    UNION ALL
    SELECT DISTINCT b.id_product, d.prerequisite, b.hops + 1
    FROM behind b
    JOIN open_dependencies d USING (id_task)
    ANTI JOIN recurring.behind seen
        ON seen.id_product = b.id_product AND seen.id_task = d.prerequisite
)
SELECT id_product, id_task, type_task, status, hops
FROM behind JOIN task_states USING (id_task) ANTI JOIN open_dependencies USING (id_task)
