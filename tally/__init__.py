"""tally: a Spark-native engine for cleaning and analysing financial transaction feeds.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``tally.functions``  column expressions (null tokens, id normalization, strict parsing, rounding)
* ``tally.sources``    feed readers, the run-snapshot store and the order-table adapter
* ``tally.operators``  reusable operators (keep-first de-duplication, dimension joins,
                       the parallel average-cost ledger, the per-key cost fold)
* ``tally.plans``      the cleaning job, curated and business views, dashboard datasets,
                       data-quality reports, approximate statistics and models
* ``tally.streaming``  incremental versions of the cleaning job and its views
* ``tally.jobs``       one entry point per job, taking ``(spark, tables_dir)``;
                       ``python -m tally JOB TABLES_DIR`` runs one from the command line
* ``tally.oracle``     expected-result SQL (DuckDB) for the jobs whose result SQL can state
"""

__version__ = "0.1.0"
