"""What the corpus operators share: words, mapping rows in Python tasks, stored tables and salted joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.workspace import new_folder

#: A word: a run of anything but ASCII blanks. ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows sent back to Spark at a time.
BATCH_ROWS = 2048


def table(spark, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, a null text as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def flat_map(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """The tuples that ``function(*row)`` gives for each row, as rows of ``schema``."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.extend(function(*row))
                if len(out) >= BATCH_ROWS:
                    yield to_batch(out, arrow)
                    out = []
            if out:
                yield to_batch(out, arrow)

    return df.mapInArrow(run, schema)


def to_batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's size when it picks a join.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def salted_join(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner", salts: int = 4) -> DataFrame:
    """Join ``many`` to ``one``, which has one row per key, when a few keys may hold much of ``many``.

    Each key's rows are dealt over ``salts`` groups by a hash of the row and
    each row of ``one`` is repeated for every group, so no task receives a
    whole hot key. Rows of ``many`` with a null key stay spread as well. Few
    groups are enough, as adaptive execution splits what is still too large.
    """
    salt = F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int")
    one = one.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    return many.withColumn("_salt", salt).join(one, [*keys, "_salt"], how).drop("_salt")
