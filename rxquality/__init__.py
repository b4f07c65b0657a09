"""rxquality: medication-safety and pharmacy-quality analytics on Apache Spark.

The package turns raw enrollment, claim, drug, intervention and gap feeds into
curated tables, member-level measure results (adherence, high-risk medication,
drug interaction, statin use, medication review), contract roll-ups with
estimated star ratings, governed extracts, and audit and evaluation reports
over logged assistant traffic.  Every job is a DataFrame transformation; the
measure logic is illustrative and results are never official ratings.

Layout:

* ``sources``   -- declared schemas, readers, ingestion, definition loading,
                   seeded synthetic tables.
* ``functions`` -- column-level helpers: exact rounding, text patterns, masks.
* ``operators`` -- the jobs themselves, each a function of DataFrames.
* ``plans``     -- end-to-end plans over a folder of raw tables, one function
                   per named query, and materialised gold tables.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
