"""Operators for building text corpora: filters, deduplication, tokens, packing, sharding and search.

Every operator takes and returns DataFrames; ``queries`` applies each of them to a
folder of stored tables.  Nothing else in the package imports this subpackage.
"""
