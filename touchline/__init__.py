"""Football match and player analytics on Spark.

The library turns team-match rows (``match_sides``) and player-match rows
(``appearances``) into reports on fixtures, shot accuracy, fouls, expected
goals, squads, scoring form, discipline and referees.  Every report is a
lazy DataFrame transform built from Spark's own operators, so the same code
runs on a laptop and on a cluster.

Sub-packages:

* ``functions`` - column expressions shared by the reports.
* ``sources``   - raw CSV upload parsing and saved-report input/output.
* ``operators`` - reusable relational building blocks (pairing, dedupe, ranking).
* ``plans``     - the reports themselves, grouped by subject.
* ``streaming`` - incremental versions of ingest and reports.
* ``jobs``      - one entry point per report taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
