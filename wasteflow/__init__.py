"""wasteflow: Spark jobs over the operational data of a waste collection service.

Collectors pick up loads (collections) from clients; loads are disposed of at
processing plants. The package turns the raw exports of that service into
reports, data-quality findings, rule decisions (daily caps, plant capacity),
hierarchy roll-ups and inferred categories. Every job is a function from
DataFrames to DataFrames, so Catalyst plans the whole job and the work stays
on the executors.

Layout:
  sources/    typed reads of the raw tables, snapshot writes, generators, JDBC
  functions/  column helpers (exact rounding, LIKE, null-safe keys, ...)
  operators/  the reusable DataFrame operators (reports, quality, graph, rules)
  plans/      the named jobs: (spark, data_dir) -> DataFrame
  streaming/  Structured Streaming forms of the order-dependent rules
"""

__version__ = "0.1.0"
