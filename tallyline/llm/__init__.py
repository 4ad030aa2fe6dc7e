"""Prepare text corpora for model training: deduplication, filtering, tokenization and sharding.

Unless documented otherwise, an operator returns its input rows with columns added. An added column
replaces an input column of the same name; all other columns pass through, regardless of name.
"""
