WITH logs AS (FROM stored_logs), users AS (FROM stored_users)
${report_rows}
