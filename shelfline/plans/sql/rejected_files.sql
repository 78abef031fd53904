WITH {eligible}, {verdicts}
SELECT source_key, day, reason, malformed_rows, brand_rows, bad_date_rows FROM verdicts WHERE reason IS NOT NULL
