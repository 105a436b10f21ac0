-- The twelve weekly counts of every team, and the line fitted through them.
-- uses: task_states
WITH team_weeks AS (
    SELECT scrum_team, status, unnest(range(12)) AS week_no,
           (SELECT min(reported_at) FROM status_updates
            WHERE task = id_task AND status = 'done') AS first_done,
           (SELECT date_trunc('week', max(reported_at)) FROM status_updates) AS last_week
    FROM task_states
    WHERE type_task = 'PRODUCT'
),
counts AS (
    SELECT scrum_team, week_no, count(*) FILTER (status <> 'done') AS n_open,
           count(*) FILTER (first_done < last_week + to_weeks(week_no::INT - 10)) AS n_done
    FROM team_weeks
    GROUP BY ALL
)
SELECT scrum_team, n_open, regr_slope(n_done, week_no) AS tasks_per_week,
       if(n_open = 0, 0, n_open / nullif(tasks_per_week, 0)) AS weeks_left
FROM counts
GROUP BY scrum_team, n_open
