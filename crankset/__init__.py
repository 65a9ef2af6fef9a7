"""crankset: retail analytics, data-quality and ingestion jobs on Spark.

The package is organised by what a piece of code is:

* ``sources``   - reading the retail tables and moving data through files,
                  databases and message formats;
* ``functions`` - column expressions shared by many jobs (net revenue,
                  labels, cleaning, safe casts);
* ``operators`` - reusable DataFrame transformations (relational helpers,
                  windows, constraints, table changes, warehouse jobs);
* ``plans``     - the named business queries and jobs, each a function of
                  ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` - Structured Streaming jobs for ticks, sensors and change
                  feeds.
"""

__version__ = "0.1.0"
