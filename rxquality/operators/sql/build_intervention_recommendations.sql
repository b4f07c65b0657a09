-- Ranked rule-based actions for members with a non-compliant result in a year.
WITH RECURSIVE {{curated}}, {{fact}}, {{recommendations}}
SELECT * FROM recommendations
