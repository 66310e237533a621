"""Runnable jobs: each takes ``(spark, table_dir)`` and returns a DataFrame.

``table_dir`` is a folder holding the ledger tables as ``<name>.parquet``
(see :mod:`bazaar.sources.tables`). The job parameters used here are those
of the ledger snapshot the jobs are written for: reports close on
``REPORT_DATE`` and the owner's seller tag is ``SELLER_TAG``.
"""
