"""The trip-file null rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that trip files use for a missing value. Only whole fields
# match: 'na', ' NA' or 'unknown' stay text. This rule is for trip files only;
# in the place list 'NA' is a country code.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]


def null_tokens_to_null(col: Column | str) -> Column:
    """NULL for an empty field or a null token, the text unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(NULL_TOKENS), c)
