-- uses: tasks
WITH reports AS (
    SELECT DISTINCT task, scrum_team, status,
           floor((reported_at::DATE - DATE '2025-01-06') / 14)::INT AS sprint
    FROM status_updates JOIN tasks ON task = id_task
    WHERE type_task = 'PRODUCT' AND reported_at IS NOT NULL
)
SELECT DATE '2025-01-06' + 14 * r.sprint AS sprint_start, r.scrum_team, count(*) AS n_committed,
       count(done.task) AS n_delivered, count(carried.task) AS n_carried_in,
       100.0 * n_delivered / n_committed AS pct_delivered
FROM reports r
LEFT JOIN reports done ON done.task = r.task AND done.sprint = r.sprint AND done.status = 'done'
LEFT JOIN reports carried
    ON carried.task = r.task AND carried.sprint = r.sprint - 1 AND carried.status = 'committed'
WHERE r.status = 'committed'
GROUP BY r.sprint, r.scrum_team
