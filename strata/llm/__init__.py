"""Operators that prepare text corpora for training language models: sharding,
exact and near deduplication, quality rules, source mixing, WARC archives,
SentencePiece encoding, licence scans, URL filters and repeated-passage removal.

Every operator is a function from DataFrames to DataFrames; ``jobs`` applies them to
the tables of one folder.
"""
