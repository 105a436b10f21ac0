-- uses: draft_steps
SELECT * EXCLUDE (needs), coalesce(array_to_string(needs, '|'), '') AS depends_on,
       len(needs)::INT AS n_depends_on
FROM draft_steps
