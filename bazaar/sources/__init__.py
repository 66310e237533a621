"""Readers and writers: input tables, mail folders, the ledger store and CSV export."""
