"""martwright: retail marts, keyed lending-report refreshes and data tests on Spark.

The library is a set of DataFrame functions. Models take DataFrames and return
one DataFrame; only :mod:`martwright.sources` touches storage. Everything runs
as ordinary Spark SQL plans, so Catalyst prunes columns, pushes filters into
the Parquet scans and adaptive execution picks join strategies at run time.

Packages:

* ``functions``  -- scalar column expressions (money, dates, text, ids)
* ``operators``  -- relational building blocks (keyed joins, NOT IN, pivots,
  latest-version and gap-free numbering windows, keyed refresh, data tests)
* ``sources``    -- declared schemas, CSV seeds, source catalog, snapshots
* ``plans``      -- the retail and lending models
* ``streaming``  -- Structured Streaming maintenance of marts and checks
* ``jobs``       -- runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
