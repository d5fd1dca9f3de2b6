"""Tables stored so that lookups by any of several columns read few files.

Sorting by one column helps only lookups by that column.  Here rows follow a
space-filling curve: each column is cut into ranges of about equally many rows, and
the bits of the ranges' numbers are interleaved.  A file then covers a narrow range of
every column, and Parquet's minima and maxima let a lookup skip most files.  Bloom filters do the same for
columns without a useful order, such as account numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # each column is cut into 2^6 ranges


def _range_number(value: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are at or below ``value``; 0 for null."""
    return reduce(lambda a, b: a + b, [F.coalesce(value >= F.lit(cut), F.lit(False)).cast("long") for cut in cuts], F.lit(0))


def curve_position(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The place of each row of ``df`` on a curve through the space of ``columns``, which are SQL expressions for numbers."""
    values = [F.expr(c) for c in columns]
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(v, shares) for v in values]).first()
    numbers = [_range_number(v, sorted(set(found or []))) for v, found in zip(values, cuts)]
    places = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
              for bit in range(bits) for i, number in enumerate(numbers)]
    return reduce(lambda a, b: a + b, places)


def write_for_lookups(df: DataFrame, path: str, columns: list[str], hashed: tuple[str, ...] = (), files: int | None = None,
                      bits: int = BITS) -> None:
    """Store ``df`` along the curve through ``columns``, with Bloom filters on the columns in ``hashed``.

    ``files`` sets the number of files; by default Spark chooses it by size.
    """
    placed = df.withColumn("_place", curve_position(df, columns, bits))
    ranged = placed.repartitionByRange(files, "_place") if files else placed.repartitionByRange("_place")
    writer = ranged.sortWithinPartitions("_place").drop("_place").write
    for column in hashed:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
