-- The whole report, once for every week.
-- uses: dependencies, distinct_updates
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', reported_at)::DATE AS week_start
    FROM status_updates
    WHERE reported_at IS NOT NULL
),
reports AS (
    SELECT week_start, task AS id_task, arg_max_null(status, [batch_seq, row_seq]) AS reported
    FROM weeks JOIN distinct_updates ON reported_at < week_start + 7
    GROUP BY ALL
),
needed AS (SELECT id_task, count(*) AS n_needed FROM dependencies GROUP BY ALL),
met AS (
    SELECT week_start, d.id_task, count(*) AS n_met
    FROM dependencies d JOIN reports r ON r.id_task = d.prerequisite AND r.reported = 'done'
    GROUP BY ALL
)
SELECT week_start, type_task,
       coalesce(reported, if(n_met = n_needed, 'ready', 'waiting')) AS status,
       count(*) AS n_tasks
FROM (
    SELECT id_task, type_task, unnest((SELECT list(week_start) FROM weeks)) AS week_start FROM tasks
)
LEFT JOIN needed USING (id_task)
LEFT JOIN reports USING (week_start, id_task)
LEFT JOIN met USING (week_start, id_task)
GROUP BY ALL
