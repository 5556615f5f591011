"""Substring deduplication: rank suffixes to remove passages that occur earlier in the corpus.

`removal` provides the operator. It uses `pieces` to filter out text that does not need ranking,
then ranks the remaining suffixes with `doubling`.
"""
