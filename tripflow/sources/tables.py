"""Parquet tables kept under one warehouse folder.

Each table is a folder of Parquet files partitioned by ``load_id``, the load
that wrote the rows. Batch loads take a fresh load id, so loading the same
rows twice stores them twice. A streaming micro-batch takes an id derived
from its batch number and replaces only its own partition, so a batch that
is replayed after a failure overwrites what its first attempt wrote instead
of adding to it. Readers see the table's own columns; ``load_id`` is kept for
lineage and incremental work.

A table's files lie in a numbered version folder. Replacing a table writes the
next version beside the current one, which stays in force until the new one is
complete; a failed write leaves the table as it was, and a job may read the
table that it replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "load_id"


def new_load_id(kind: str = "batch") -> str:
    """A load id that no other load uses."""
    return f"{kind}-{uuid.uuid4().hex}"


class Warehouse:
    """Named Parquet tables in one folder, each with a fixed schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._replaced: dict[str, list[str]] = {}

    def _path(self, location: str):
        """A location as a path of the cluster's file system, and that file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _version(self, name: str) -> int | None:
        """The number of the table's newest complete version."""
        path, fs = self._path(f"{self.root}/{name}")
        if not fs.exists(path):
            return None
        folders = [status.getPath() for status in fs.listStatus(path)]
        complete = [f.getName() for f in folders if fs.exists(self._path(f"{f}/_SUCCESS")[0])]
        return max((int(n.removeprefix("v")) for n in complete), default=None)

    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        return f"{self.root}/{name}/v{self._version(name) or 0}"

    @staticmethod
    def _stored(schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField(LOAD_ID, T.StringType())])

    def exists(self, name: str) -> bool:
        return self._version(name) is not None

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table unless it exists; an existing table keeps its rows."""
        if self.exists(name):
            return
        empty = self.spark.createDataFrame([], self._stored(schema))
        empty.write.mode("append").partitionBy(LOAD_ID).parquet(self.location(name))

    def read(self, name: str, schema: T.StructType, with_load_id: bool = False) -> DataFrame:
        """The table's rows with the given schema, optionally with ``load_id``."""
        df = self.spark.read.schema(self._stored(schema)).parquet(self.location(name))
        cols = [f.name for f in schema.fields] + ([LOAD_ID] if with_load_id else [])
        return df.select(*cols)

    @staticmethod
    def _bind(df: DataFrame, schema: T.StructType) -> DataFrame:
        # Columns are bound by name, never by position.
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def append(self, name: str, df: DataFrame, schema: T.StructType, load_id: str | None = None) -> str:
        """Append rows, bound to the schema by column name; returns the load id."""
        load_id = load_id or new_load_id()
        rows = self._bind(df, schema).withColumn(LOAD_ID, F.lit(load_id))
        rows.write.mode("append").partitionBy(LOAD_ID).parquet(self.location(name))
        return load_id

    def replace_load(self, name: str, df: DataFrame, schema: T.StructType, load_id: str) -> None:
        """Write the rows of one load, replacing any earlier attempt of the same load."""
        rows = self._bind(df, schema).withColumn(LOAD_ID, F.lit(load_id))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID)
            .parquet(self.location(name))
        )

    def _loads(self, location: str) -> set[str]:
        """The folders of the loads in a version of a table."""
        path, fs = self._path(location)
        return {f for f in (s.getPath().getName() for s in fs.listStatus(path)) if f.startswith(f"{LOAD_ID}=")}

    def _loads_read(self, df: DataFrame, location: str) -> set[str]:
        """Of the files that ``df`` is computed from, the folders of those that lie in ``location``."""
        inside = self._path(location)[0].toUri().getPath() + "/"
        files = (self._path(f)[0] for f in df.inputFiles())
        return {f.getParent().getName() for f in files if f.toUri().getPath().startswith(inside)}

    def overwrite(self, name: str, df: DataFrame, schema: T.StructType) -> None:
        """Replace the whole table with these rows, which may be computed from it.

        Rows that carry a ``load_id`` keep it, so a load replayed later still
        replaces its own rows. Loads that others appended after ``df`` read the
        table are carried over; only one job may replace a table at a time. Of
        the versions this object wrote, the last two are kept: readers of the
        version just replaced can finish. Versions of other runs stay.
        """
        load_id = F.col(LOAD_ID) if LOAD_ID in df.columns else F.lit(new_load_id("rebuild"))
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], load_id.alias(LOAD_ID))
        current = self._version(name)
        target = f"{self.root}/{name}/v{0 if current is None else current + 1}"
        source = self.location(name)
        read = self._loads_read(df, source)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(LOAD_ID).parquet(target)
        if read:
            missed = sorted(self._loads(source) - read)
            if missed:
                late = self.spark.read.schema(self._stored(schema)).option("basePath", source).parquet(*[f"{source}/{m}" for m in missed])
                late.write.mode("append").partitionBy(LOAD_ID).parquet(target)
        written = self._replaced.setdefault(name, [])
        written.append(target)
        while len(written) > 2:
            path, fs = self._path(written.pop(0))
            fs.delete(path, True)


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
