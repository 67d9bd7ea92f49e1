"""triplens: rail punctuality analytics on Apache Spark.

Stop-level arrival and departure announcements and next-day timetables are
turned into trip tables, enriched with station names and distances, merged
into a deduplicated history, summarised as RT+5 punctuality reports, and used
to train, score and backtest delay classifiers. Every step is a DataFrame
transformation; heavy lifting stays inside Spark's JVM operators.

Sub-packages:

* ``triplens.sources``   -- table readers, timetable JSON envelope, landing sinks
* ``triplens.functions`` -- reusable ``Column`` builders (kinds, codes, geometry, time)
* ``triplens.operators`` -- DataFrame -> DataFrame jobs (events, trips, history, reports)
* ``triplens.ml``        -- features, MLlib pipelines, evaluation and backtests
* ``triplens.streaming`` -- Structured Streaming versions of the incremental jobs
* ``triplens.plans``     -- end-to-end jobs that read a table folder and return results
"""

__version__ = "0.1.0"
