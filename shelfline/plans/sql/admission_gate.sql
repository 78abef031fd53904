WITH {eligible}, {verdicts}
SELECT source_key, day, file, reason IS NULL AS admitted, reason FROM verdicts
