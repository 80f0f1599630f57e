"""Text corpus preparation for language model training: scans, deduplication, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* rows with a null ``doc_id`` are dropped, as no result could reference them, and null text is treated as empty;
* rows that share a ``doc_id`` are assumed to be duplicates, so the result for one may apply to all;
* other columns are never read, so they cannot cause name collisions;
* each document is processed whole, so a task needs memory of tens of times the size of the longest one;
* empty input produces an empty result.
"""
