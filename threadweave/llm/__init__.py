"""Training-data preparation: filters, counts, deduplication, encoding, sharding.

Each module holds one operator as a DataFrame function with its own parameters;
:mod:`threadweave.llm.jobs` runs them over stored tables.
"""
