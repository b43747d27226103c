"""cadenza: sales analytics for a music retailer on Apache Spark.

The library reads the store's raw tables (staff, buyers, invoices, invoice
lines and the artist/album/track/genre catalogue), cleans them, and answers
the usual retail questions -- best sellers, revenue by geography, purchase
frequency, churn, lifetime value, product affinity -- as lazy Spark
DataFrames built only from built-in expressions, so the same code runs on a
laptop and on a large cluster.

Layout:

* ``cadenza.sources``   -- table schemas, readers and writers, batch ingest
  and merge of invoice lines.
* ``cadenza.functions`` -- reusable column expressions (names, money,
  exact rounding, calendar arithmetic).
* ``cadenza.plans``     -- shared sub-plans (de-duplicated sales lines,
  market filters), the shared work folder and the batch report run.
* ``cadenza.operators`` -- the analyses, one module per subject.
* ``cadenza.streaming`` -- Structured Streaming ingest and running totals.
* ``cadenza.jobs``      -- one ``(spark, root)`` entry point per analysis.
"""

__version__ = "0.1.0"
