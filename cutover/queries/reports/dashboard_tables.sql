-- uses: status_totals, status_share, status_by_owner_desc
SELECT 'share' AS chart, type_task, 'Total' AS label, status, n_tasks, pct, sort_no
FROM status_share
UNION ALL
SELECT 'overall', 'ALL', 'Total', status, n_tasks, NULL, sort_no FROM status_totals
UNION ALL
SELECT 'owner', type_task, related_to, status, n_tasks, NULL, sort_no FROM status_by_owner_desc
