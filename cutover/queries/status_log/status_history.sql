-- uses: update_sequence
WITH versioned AS (
    SELECT *, count(*) FILTER (update_no = 1 OR status IS DISTINCT FROM previous)
                  OVER (PARTITION BY task ORDER BY update_no) AS version_no
    FROM update_sequence
),
versions AS (
    SELECT task, version_no, status, count(*) AS n_updates,
           arg_min(batch_seq, update_no) AS from_batch, arg_min(row_seq, update_no) AS from_row
    FROM versioned
    GROUP BY ALL
)
SELECT *, lead(from_batch) OVER in_order AS to_batch, lead(from_row) OVER in_order AS to_row,
       to_batch IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY task ORDER BY version_no)
