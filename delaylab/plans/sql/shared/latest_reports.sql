SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY sent_at DESC, report_id DESC) = 1
