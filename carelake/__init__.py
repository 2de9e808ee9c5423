"""carelake: Spark jobs for a multi-tenant IoT care-platform data lake.

The package computes daily measurement KPIs and event totals per tenant,
keeps a KPI registry with each indicator's latest value, replicates a
change-data-capture topic into a current-state table, and fits seasonal
forecasts to many sensor series at once to find sustained anomalies.

Layout:

* ``sources``   – declared table schemas, readers and writers (Parquet,
  JDBC, CSV, topics) and the job-output location.
* ``functions`` – column expressions (UUIDs, local days, epoch millis).
* ``operators`` – pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     – runnable queries and whole jobs over a data folder.
* ``streaming`` – Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
