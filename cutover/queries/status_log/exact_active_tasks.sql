-- The true counts that approx_active_tasks estimates.
WITH reports AS (
    SELECT DISTINCT task, date_trunc('week', reported_at)::DATE AS week
    FROM status_updates
    WHERE task IS NOT NULL AND reported_at IS NOT NULL
)
SELECT week_start, count(DISTINCT task) FILTER (week = week_start) AS n_week,
       count(DISTINCT task) FILTER (week >= week_start - 21) AS n_four_weeks,
       count(DISTINCT task) AS n_to_date
FROM (SELECT DISTINCT week AS week_start FROM reports) JOIN reports ON week <= week_start
GROUP BY week_start
