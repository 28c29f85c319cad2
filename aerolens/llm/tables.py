"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.config import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later stages and lost executors reread the files
    instead of computing the rows again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 26


def maybe_among(df: DataFrame, column: str, members: DataFrame, member: str) -> DataFrame:
    """``df`` with a flag ``maybe``: false only if ``column`` is surely not in ``members``.

    The members set bits in a bitmap of 2 ** FILTER_BITS bits, cut into rows
    of 4 KB. The bitmap is 8 MB at most, whatever the tables' size, so it can
    be broadcast, and wide rows without a partner are told apart before any
    shuffle. A false alarm costs a shuffled row, not a wrong result.
    """

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))

    bits = members.select(place(member).alias("at")).groupBy(F.shiftright("at", 15).alias("_cell"))
    bitmap = bits.agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(32767)).alias("_bits"))
    at = place(column).bitwiseAND(32767)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    flag = F.coalesce(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    joined = df.withColumn("_cell", F.shiftright(place(column), 15)).join(F.broadcast(bitmap), "_cell", "left")
    return joined.withColumn("maybe", flag).drop("_cell", "_bits")
