-- A cell has a greatest length, and cannot tell empty text from null.
-- uses: task_report
SELECT nullif(left(COLUMNS(*), 32767), '') AS "\0" FROM task_report
