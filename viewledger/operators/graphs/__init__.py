"""Graph algorithms implemented as iterative joins.

Each iteration is materialised to shared scratch storage. This truncates the lineage, so plans stay
small and losing an executor means recomputing at most part of one iteration.
"""
