WITH {eligible}
SELECT DISTINCT source_key, day, day_date FROM elig
