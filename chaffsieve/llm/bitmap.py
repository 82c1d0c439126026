"""A filter of fixed size for values that may be in a table, however large that table is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB. A table of 6 million values lets one of eleven other values through.
BITS = 1 << 26
#: 128 KB, for tests inside of expressions.
SMALL_BITS = 1 << 20


def maybe_in(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The ``rows`` whose hash in ``column`` may be in the only column of ``values``, also hashes.

    None that is there gets lost. Few others come along while ``values`` has far fewer rows than
    ``BITS``; beyond that more and more do, so an exact join has to follow. Nulls go.
    """
    place = F.pmod(F.col(values.columns[0]), F.lit(BITS)) + 1
    maps = (values.dropna().groupBy(F.bitmap_bucket_number(place).alias("bitmap bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap bits")))
    own = F.pmod(F.col(column), F.lit(BITS)) + 1
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("bitmap bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(own) == F.col("bitmap bucket"))
            .filter(is_set).select(*[rows[c] for c in rows.columns]))


def bit_test(values: DataFrame) -> Callable[[Column], Column]:
    """A test for hashes that may be in the only column of ``values``, for use in any expression.

    It passes all that are there and, while ``values`` has far fewer rows than ``SMALL_BITS``, few
    others. An exact join has to follow.
    """
    place = F.pmod(F.col(values.columns[0]), F.lit(SMALL_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    filled = values.dropna().groupBy(F.floor(place / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
    numbers = ["0"] * (SMALL_BITS // 64)
    for r in filled:
        numbers[r["at"]] = str(r["bits"])
    table = F.split(F.lit(",".join(numbers)), ",").cast("array<bigint>")

    def test(value: Column) -> Column:
        own = F.pmod(value, F.lit(SMALL_BITS))
        return F.getbit(F.get(table, F.shiftright(own, 6).cast("int")), (own % 64).cast("int")) == 1

    return test
