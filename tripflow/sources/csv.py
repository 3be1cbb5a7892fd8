"""Headered CSV files: trip files in, trip tables out.

Files are read by header, never by position: an explicit schema would bind
columns by position and silently misalign files whose columns come in another
order. All fields are read as text; the trip-file null rule and the parsers
in :mod:`tripflow.functions` then give the values. Fields may hold commas,
doubled quotes and line breaks, so quoting follows RFC 4180 and records may
span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.nulls import null_tokens_to_null
from tripflow.operators.partitioning import split_bytes
from tripflow.sources.csv_split import read_split_csv

# Reader options shared by batch and stream reads of trip files.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

#: Columns of files with headers of their own that are handed on one by one.
NEAR_COLUMNS = 12

# Writer options: keep white space, quote where needed with doubled quotes.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def read_csv_text(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """Read headered CSV files of one header layout; every column is text.

    The header of the files names the columns. A file whose header differs
    from the others fails the read instead of being bound by position. Each
    file is read by one task, unless one is larger than a split: then all are
    read in splits.
    """
    lookup = {"recursiveFileLookup": str(recursive).lower()}
    whole = spark.read.options(**CSV_READ_OPTIONS, **lookup).csv(paths)
    largest = spark.read.format("binaryFile").options(**lookup).load(paths).agg(F.max("length")).first()[0] or 0
    if largest <= split_bytes(spark):
        return whole
    return read_split_csv(spark, paths, recursive, whole.columns, CSV_READ_OPTIONS)


def read_csv_by_own_header(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str],
    aliases: dict[str, str] | None = None,
    required: tuple[str, ...] = (),
    max_columns: int = 64,
) -> DataFrame:
    """Read CSV files whose headers differ: ``columns`` as text, found by each file's own header.

    Names match in any case and order; ``aliases`` maps other names to theirs.
    A column that a file lacks is NULL in its rows, other columns are dropped.
    A file that lacks a ``required`` column, names a column twice or has more
    than ``max_columns`` fails the read. Files are read once: each one is read
    in order by a single task, which takes the first record as the header.
    """
    aliases = aliases or {}
    # One field more than is read: only a reader that selects fields fills short records with NULL
    # at once, where it otherwise raises an error inside for every field that a record lacks.
    fields = ", ".join(f"_{i} string" for i in range(max_columns + 2))
    options = {**CSV_READ_OPTIONS, "header": "false", "recursiveFileLookup": "true", "columnPruning": "true"}
    records = spark.read.options(**options).schema(fields).csv(paths)
    # Most files have few columns, so those after the first ones are sent to Python as one text, NULL where all of them are.
    near = [f"_{i}" for i in range(min(NEAR_COLUMNS, max_columns))]
    far = [f"_{i}" for i in range(len(near), max_columns + 1)]
    records = records.select("_metadata.file_path", *near, F.when(F.coalesce(*far).isNotNull(), F.to_json(F.array(*far))).alias("far"))

    def positions(record: list[str | None], path: str) -> dict[str, int]:
        if record[-1] is not None:
            raise ValueError(f"{path} has more than {max_columns} columns")
        found: dict[str, int] = {}
        for i, text in enumerate(record):
            name = (text or "").lstrip("\ufeff").lower()
            name = aliases.get(name, name)
            if name in columns and name in found:
                raise ValueError(f"{path} has two columns for {name}")
            found[name] = i
        missing = [c for c in required if c not in found]
        if missing:
            raise ValueError(f"{path} lacks {', '.join(missing)}")
        return found

    def bind(batches):
        import json

        import pyarrow as pa

        def cell(rows, i):
            if i < len(near):
                return rows.column(i + 1)
            return pa.array([text and json.loads(text)[i - len(near)] for text in rows.column(len(near) + 1).to_pylist()], pa.string())

        file, found = None, {}
        for batch in batches:
            files = batch.column(0).to_pylist()
            start = 0
            while start < len(files):
                end = start + 1
                while end < len(files) and files[end] == files[start]:
                    end += 1
                rows = batch.slice(start, end - start)
                if files[start] != file:
                    file = files[start]
                    *first, others = [c[0].as_py() for c in rows.columns[1:]]
                    found = positions([*first, *(json.loads(others) if others else [None] * len(far))], file)
                    rows = rows.slice(1)
                cells = [cell(rows, found[c]) if c in found else pa.nulls(rows.num_rows, pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays(cells, names=columns)
                start = end

    return records.mapInArrow(bind, ", ".join(f"{c} string" for c in columns))


def with_file_name(df: DataFrame, root: str) -> DataFrame:
    """Add ``file_name``, each row's source path relative to ``root``."""
    return df.withColumn("file_name", relative_path(F.col("_metadata.file_path"), root))


def relative_path(path: F.Column, root: str) -> F.Column:
    """A file path URI made relative to ``root`` and decoded back to text."""
    tail = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    tail = tail.rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    start = F.instr(decoded, tail)
    return F.when(start > 0, decoded.substr(start + F.lit(len(tail)), F.lit(1 << 30)))


def apply_null_rule(df: DataFrame, columns: list[str]) -> DataFrame:
    """Set empty fields and trip-file null tokens to NULL in the given columns."""
    return df.withColumns({c: null_tokens_to_null(c) for c in columns})


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write headered UTF-8 CSV files in the DataFrame's column order.

    Wall-clock times are written as ``yyyy-MM-dd HH:mm:ss``, with a fraction
    only where there is one.
    """
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    df = df.withColumns({c: F.col(c).cast("string") for c in times})
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV files written by :func:`write_csv` back with a schema.

    The header is checked against the schema's names, so columns are bound by
    name order, and empty fields read as NULL.
    """
    times = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in times else f for f in schema.fields])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(text).csv(path)
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in times})


def scan_trip_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Trip CSV files of one header layout as text, names folded, null rule applied.

    Columns are found by header name; values are the field text byte for
    byte, except that empty fields and trip-file null tokens are NULL.
    """
    from tripflow.operators.conform import fold_column_names

    df = fold_column_names(read_csv_text(spark, paths))
    return apply_null_rule(df, df.columns)
