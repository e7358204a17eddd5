"""Short keys that stand for long ids where rows are shuffled by them.

A feed has many rows for each account, and a hashed id is longer than all the rest
of a row and doesn't compress.  96 bits of hash tell ids apart: among a billion
of them, two share a key with a chance of about one in a hundred billion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_key(name: str) -> Column:
    """Key of the id in column ``name``, under the same name."""
    return F.struct(F.xxhash64(name).alias("high"), F.hash(name).alias("low")).alias(name)
