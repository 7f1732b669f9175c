"""Training-data operators: mixing, quality rules, deduplication, tokenization, scans and search.

Each module holds one operator with its general interface and, at the end, the job that applies it
to a folder of tables.  Nothing else in the library imports this subpackage.
"""
