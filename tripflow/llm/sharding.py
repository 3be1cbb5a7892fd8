"""Put documents into shards by jump consistent hashing.

The shard of a document follows from its id and the number of shards alone,
without a table of ring positions, and one more shard takes its even part of
the rows from the others while all other rows stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.rows import stored, table

#: Rows of a shard that one task numbers, on average.
SLOT_ROWS = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        # The key seeds a linear congruential generator; its upper bits say how far the key jumps.
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        upper = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / upper)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key, spread by a 64-bit hash first; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def number_slots(df: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """``df`` with ``slot``: its row's place in its shard, from 0 and without gaps.

    Each shard is cut into parts by a hash of the key, each part is numbered by
    itself, and parts start where the one before ends. The number of parts
    follows the number of rows, so no task numbers a whole shard.
    """
    parts = df.count() // SLOT_ROWS + 1
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts))
    counts = stored(df.groupBy(shard, part.alias("_part")).agg(F.count("*").alias("_rows")), "shard-parts")
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*[c for c in df.columns if c != shard]))
    return (
        df.withColumn("_part", part)
        .join(starts, [shard, "_part"])
        .withColumn("slot", F.col("_start") + inside - 1)
        .select(*df.columns, "slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_slots(stored(docs, "sharded")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
