"""Leave rows without a match out of a join before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4 MB, however many ids there are.
FILTER_BITS = 1 << 25


def likely_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """All rows whose key is in ids, and few others.

    rows[key] and the first column of ids are bigint. Every id sets one bit of a bitmap of fixed size,
    which is broadcast. The more ids, the more other rows pass, so an exact join has to follow. Rows with a
    null key are left out.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1

    place_of_id = place(ids[ids.columns[0]])
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place_of_id).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place_of_id)).alias("_bits"))
    bit = F.bitmap_bit_position(place(rows[key]))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.where(rows[key].isNotNull()).join(
        F.broadcast(bitmaps), (F.bitmap_bucket_number(place(rows[key])) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
