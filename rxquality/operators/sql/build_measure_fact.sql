-- The member-measure-year fact for 2022-2024.
WITH RECURSIVE {{curated}}, {{fact}}
SELECT * FROM fact
