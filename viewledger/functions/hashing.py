"""Row hashing for staging tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the columns concatenated as strings, with null as `None`.

    The format must match existing tables. It has no separator, so `ab, c` and `a, bc` collide.
    Loads therefore detect changes by comparing columns, never hashes.
    """
    values = ", ".join(
        f"coalesce(cast(`{name}` AS string), 'None')" for name in columns
    )
    return expr(f"sha2(concat({values}), 256)")
