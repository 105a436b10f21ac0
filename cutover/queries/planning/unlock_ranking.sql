-- uses: dependency_states
WITH sole_blockers AS (
    SELECT * FROM dependency_states
    WHERE reported IS NULL AND prerequisite_status <> 'done'
    QUALIFY count(*) OVER (PARTITION BY id_task) = 1
)
SELECT prerequisite AS id_task, prerequisite_status AS status, count(*) AS n_unlocked,
       count(DISTINCT worked_on) FILTER (type_task = 'PRODUCT') AS n_products,
       rank() OVER (ORDER BY count(*) DESC) AS unlock_rank
FROM sole_blockers
WHERE prerequisite <> sole_blockers.id_task
GROUP BY prerequisite, prerequisite_status
