"""Bring trip rows of any header layout into the trips layout, by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import ENRICH_COLUMNS, TRIPS_SCHEMA


class LayoutError(ValueError):
    """A trip file's columns cannot be conformed to the trips layout."""


def fold_column_names(df: DataFrame) -> DataFrame:
    """Fold every column name to lower case; two names equal after folding fail."""
    folded = [c.lower() for c in df.columns]
    seen: set[str] = set()
    for name in folded:
        if name in seen:
            raise LayoutError(f"two columns are named {name!r} once case is folded")
        seen.add(name)
    return df.toDF(*folded)


def rename_time_column(df: DataFrame) -> DataFrame:
    """Name the departure column ``departure_time``; files may call it ``datetime``."""
    if "datetime" in df.columns and "departure_time" in df.columns:
        raise LayoutError("both datetime and departure_time are present")
    return df.withColumnsRenamed({"datetime": "departure_time"})


def require_coordinates(df: DataFrame) -> DataFrame:
    missing = [c for c in ("origin_coord", "destination_coord") if c not in df.columns]
    if missing:
        raise LayoutError(f"missing coordinate column(s): {', '.join(missing)}")
    return df


def normalize_layout(df: DataFrame) -> DataFrame:
    """Fold names, rename the time column and check the coordinate columns."""
    return require_coordinates(rename_time_column(fold_column_names(df)))


def conform_schema(df: DataFrame, keep: tuple[str, ...] = (), text_departure: bool = True) -> DataFrame:
    """Select the 13 trips columns in order, after the columns in ``keep``.

    Columns come from like-named input columns; any other input column (such
    as an uploader's ``notes``) is dropped, and a trips column the input lacks
    is added as NULL. With ``text_departure`` the departure stays text.
    """
    df = normalize_layout(df)
    cols = [F.col(k) for k in keep]
    for field in TRIPS_SCHEMA.fields:
        dtype = "string" if (field.name == "departure_time" and text_departure) else field.dataType
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(dtype).alias(field.name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(field.name))
    return df.select(*cols)


def enrichment_absent(df: DataFrame) -> DataFrame:
    """The eight enrichment columns as NULL, for rows loaded without geocoding."""
    return df.select("*", *[F.lit(None).cast(TRIPS_SCHEMA[c].dataType).alias(c) for c in ENRICH_COLUMNS])
