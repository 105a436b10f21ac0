-- uses: distinct_updates
SELECT reported_at::DATE AS report_date, status, count(*) AS n_updates
FROM distinct_updates
WHERE reported_at IS NOT NULL
GROUP BY ALL
