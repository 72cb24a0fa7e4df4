"""Contact-centre analytics on Spark.

The package loads customer-support interactions, the agent roster and team
supervisors, cleans and joins them into an enriched table, and reports volume,
mean handling time and resolution rate per agent, team and supervisor, in batch
and as Structured Streaming dashboards, together with latency, freshness,
throughput and data-integrity metrics of the dashboard itself.

Subpackages:

* ``sources``   -- reading and writing tables (Parquet, CSV, catalog tables).
* ``functions`` -- column expressions shared by every job.
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, joins,
  KPIs, audits, metrics, approximate reports).
* ``plans``     -- whole jobs: the nightly batch, reports, incremental loads,
  and one callable per named query.
* ``streaming`` -- live dashboards, mirrors and landing-folder ingestion.
"""

__version__ = "0.1.0"
