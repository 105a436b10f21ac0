-- uses: distinct_updates
SELECT task, status, batch_seq, row_seq, count(*) OVER (PARTITION BY task) AS n_updates
FROM distinct_updates
WHERE task IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task ORDER BY batch_seq DESC, row_seq DESC) = 1
