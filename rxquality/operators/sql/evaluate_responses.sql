-- Six checks and an overall pass for every logged response.
WITH {{phi}}, {{evaluated}}
SELECT * FROM evaluated
