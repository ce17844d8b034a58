SELECT report_id, count(report_id) AS row_count FROM raw_crash GROUP BY 1 HAVING row_count > 1
