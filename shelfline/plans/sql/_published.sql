-- Veltrona rows of admitted files (needs the eligible and verdicts fragments).
published AS (
  SELECT e.* FROM elig e JOIN verdicts v USING (source_key) WHERE v.reason IS NULL AND e.brand = 'Veltrona'
)
