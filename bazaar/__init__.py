"""bazaar: a Spark-native sales-ledger analytics engine.

The package turns raw vendor notification mails and exported sales CSV lines
into deduplicated sales, purchase and customer tables, classifies each
transaction with ordered keyword rules, and answers restocking, trend, margin,
customer and data-quality questions as DataFrame jobs.

Layout:

* ``functions``  -- column-expression helpers (text cleaning, periods, rules, ranking)
* ``sources``    -- readers and writers (input tables, mail folders, the ledger store, CSV export)
* ``operators``  -- DataFrame-in / DataFrame-out building blocks
* ``plans``      -- runnable jobs of ``(spark, table_dir)`` wiring tables to operators
* ``streaming``  -- Structured Streaming variants of the mail jobs
"""

__version__ = "0.1.0"
