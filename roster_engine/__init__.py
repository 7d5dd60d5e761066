"""Roster engine: constrained, idempotent ingest of room and student rosters,
calendar-age group reports and JSON/XML export, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- Column expressions: calendar age, exact rounding, JSON field typing.
* ``sources``   -- landing logs, JSON array files, stored tables, JDBC.
* ``operators`` -- element rules, first-arrival resolution, reports, audits, sketches.
* ``plans``     -- multi-step jobs: the exactly-once load, exports, layout, the full run.
* ``streaming`` -- the same load and counts as Structured Streaming queries.
* ``jobs``      -- one function per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
