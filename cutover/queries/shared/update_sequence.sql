-- Each update of a task with the one before it.
-- uses: distinct_updates
SELECT *, lag(status) OVER in_order AS previous, row_number() OVER in_order AS update_no
FROM distinct_updates
WHERE task IS NOT NULL
WINDOW in_order AS (PARTITION BY task ORDER BY batch_seq, row_seq)
