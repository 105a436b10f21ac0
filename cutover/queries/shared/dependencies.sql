-- A task needs its own owner's task for a step of its type, and each linked owner's otherwise.
-- uses: tasks, links
WITH needs AS (SELECT id_task AS step, unnest(depends_on) AS needed FROM task_template),
partners(type_task, worked_on, partner_type, partner) AS (
    SELECT type_task, worked_on, type_task, worked_on FROM owners
    UNION ALL SELECT 'SOURCE', source, 'PRODUCT', id_product FROM links
    UNION ALL SELECT 'PRODUCT', id_product, 'SOURCE', source FROM links
)
SELECT DISTINCT earlier.id_task AS prerequisite, task.id_task
FROM tasks task
JOIN needs USING (step)
JOIN partners USING (type_task, worked_on)
JOIN tasks earlier
    ON earlier.step = needed AND earlier.type_task = partner_type AND earlier.worked_on = partner
