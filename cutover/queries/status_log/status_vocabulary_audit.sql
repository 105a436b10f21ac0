-- uses: latest_status
WITH words AS (
    SELECT status, count(*) AS n_updates, ['done', 'committed', 'ready', 'waiting'] AS standard,
           lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS tidied
    FROM distinct_updates
    WHERE status IS NOT NULL
    GROUP BY status
)
SELECT status, n_updates,
       (SELECT count(*) FROM latest_status WHERE status = words.status) AS n_current,
       list_contains(standard, status) AS is_standard,
       CASE WHEN NOT is_standard AND list_contains(standard, tidied) THEN tidied END AS suggestion
FROM words
