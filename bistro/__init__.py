"""bistro: business-intelligence operators and jobs on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform`` and run unchanged on a laptop or a cluster:

* ``bistro.sources``   reading landed files, writing curated tables, catalog DDL
* ``bistro.functions`` column expressions (text, dates, numbers)
* ``bistro.operators`` table operators: cleaning, profiling, quality checks, aggregates,
  distributions, ranking, quantiles and clustering
* ``bistro.plans``     the end-to-end jobs and reports over the landed tables
* ``bistro.streaming`` incremental and streaming forms of the curation jobs
* ``bistro.jobs``      one function per job, ``(spark, data_dir) -> DataFrame``; run one from the
  command line with ``python -m bistro JOB DATA_DIR``
"""

__version__ = "0.1.0"
