"""Column helpers: name standardisation, type selection and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> Column:
    """A column reference that is safe for names with dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def standardized_name(name: str) -> str:
    """Strip surrounding white space, lower-case, and turn each remaining space into ``_``.

    Other punctuation is kept, so ``" A  b "`` becomes ``a__b`` and
    ``"Lap-Time (s)"`` becomes ``lap-time_(s)``.
    """
    return name.strip().lower().replace(" ", "_")


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integers, floating point and decimals count as numeric; booleans do not."""
    return isinstance(dtype, T.NumericType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    c = quoted(name)
    if is_float_type(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null, so that aggregates skip it like a missing value."""
    c = quoted(name)
    if is_float_type(df.schema[name].dataType):
        return F.nanvl(c, F.lit(None).cast(df.schema[name].dataType))
    return c


def sql_type_name(dtype: T.DataType) -> str:
    """The SQL name Spark prints for a type: BIGINT, DOUBLE, STRING, TIMESTAMP and so on."""
    return dtype.simpleString().upper()
