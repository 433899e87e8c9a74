"""Jobs: each reads the tables of one folder and returns a DataFrame.

Every job takes ``(spark, folder)``; ``folder`` holds one ``<name>.parquet``
per table. Jobs that store or land data write under the session's shared
checkpoint folder (see :mod:`flightgauge.session`).
"""
