"""Choosing columns by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ("s_no",)) -> DataFrame:
    """The numeric columns (``kind='numeric'``) or the text columns (``kind='text'``)."""
    wanted = T.NumericType if kind == "numeric" else T.StringType
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in exclude]
    return df.select(*cols)
