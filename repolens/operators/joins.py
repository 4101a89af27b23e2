"""How joins are carried out."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals both sides out by key, however small ``df`` is taken to be.

    A table that grows with the input is often estimated far below its size in memory, above all
    if it holds arrays; sent to all executors it would first have to fit into the driver.
    """
    return df.hint("merge")


def by_lookup(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals both sides out by key and looks rows of the other side up in it.

    The other side is not sorted, which pays if it is much longer. A partition of ``df`` is held in
    memory, so it must have few narrow rows, one for each key.
    """
    return df.hint("shuffle_hash")
