"""flightgauge: flight-delay and airport-weather analytics on Spark.

The package turns landed flight-API and weather-API responses into typed raw
tables, models them into a staging layer, a weather-enriched flight table and
delay marts, and answers delay, weather, network and data-quality questions
over those tables. Every job is a composition of DataFrame operators, so
Catalyst plans it and Spark distributes it.

Layout:

* ``functions``  - column expressions shared by every job (casts, means, JSON).
* ``sources``    - readers and writers: parquet tables, landed JSON lines,
                   the airport lookup object, catalog tables and views.
* ``operators``  - DataFrame -> DataFrame transforms, one module per theme.
* ``plans``      - jobs that read a folder of tables and run operators,
                   including the ones that write (model builds, ingestion,
                   merges).
* ``streaming``  - Structured Streaming versions of ingestion and of the
                   running aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
