-- Print jobs with any state.
SELECT job_id, printer_id, title, state, created_at FROM print_requests WHERE job_id IS NOT NULL AND state <> ''
