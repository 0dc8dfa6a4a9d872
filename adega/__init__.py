"""adega: a Spark-native sales lakehouse for a wine retailer.

The package moves sale records from source tables through landing, bronze,
silver and gold layers, maintains a star schema with change-aware upserts
and surrogate keys, and answers dashboard, quality and customer reports.
Every job is expressed with the DataFrame and SQL APIs so Catalyst plans it
and executors do the work.

Layout:

* ``functions`` - column expressions (money parsing, date parts, name rules).
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (latest row per key, merge, surrogate keys, star joins, sketches).
* ``sources`` - reading and writing tables, CSV, JDBC, the catalog layers,
  and the seeded sales generator.
* ``plans`` - the named jobs and reports, each a function of input frames
  plus a ``(spark, folder)`` runner that loads the tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
