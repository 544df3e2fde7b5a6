"""Headed CSV scan with type inference, and a round-trip-safe CSV sink.

Spark's own ``inferSchema`` reads 32-bit integers, keeps ``NA`` as text and
turns clock times such as ``1:31:44.742`` into timestamps on today's date. The
scan here instead reads every field as text, treats the usual missing-value
tokens as null, and picks one of BIGINT, DOUBLE, BOOLEAN or STRING per column
in a single aggregate pass. Dates, times and timestamps stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, the same set pandas uses by default for read_csv.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Field values read as booleans.
TRUE_TOKENS = ("True", "TRUE", "true")
FALSE_TOKENS = ("False", "FALSE", "false")

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"

# Timestamps are written with microseconds and an explicit offset so that a
# round trip keeps them exactly, whatever the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

FILE_ROWS = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

_TYPE_NAMES = {"BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "STRING": T.StringType()}


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as one headed CSV dataset.

    Leading and trailing spaces are kept, embedded quotes, commas and line
    breaks are quoted, nulls are written as empty fields and empty strings as
    ``""``, so that :func:`csv_read` with the same schema gives the rows back. Text with
    line breaks keeps a file from being split on reading, so no file gets more than
    ``FILE_ROWS`` rows.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


# On reading, an unquoted empty field is reported as this marker and read as null, so that
# it stays distinct from a quoted empty string ("") written for an empty text value.
_READ_NULL_MARKER = "\u0000"


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV dataset written by :func:`csv_sink` with a known schema."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def _raw_text(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    return raw.select(
        [
            F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS), F.lit(None).cast("string"))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in raw.columns
        ]
    )


def _type_expression(c: str) -> Column:
    v = F.col(f"`{c}`")
    present = v.isNotNull()
    not_int = F.count_if(present & ~(v.rlike(_INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()))
    not_num = F.count_if(present & ~v.rlike(_NUMBER_PATTERN))
    not_bool = F.count_if(present & ~v.isin(*TRUE_TOKENS, *FALSE_TOKENS))
    return (
        F.when(F.count(v) == 0, F.lit("DOUBLE"))
        .when(not_int == 0, F.lit("BIGINT"))
        .when(not_num == 0, F.lit("DOUBLE"))
        .when(not_bool == 0, F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV column in header order: ``ordinal``, ``column_name``, ``inferred_type``.

    BIGINT when every non-missing value is a 64-bit integer, else DOUBLE when
    all are numbers, else BOOLEAN when all are true/false, else STRING; a
    column with no values at all is DOUBLE. One aggregate pass over the file.
    """
    text = _raw_text(spark, path)
    names = text.columns
    one_row = text.agg(*[_type_expression(c).alias(f"t{i}") for i, c in enumerate(names)])
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).cast("bigint").alias("ordinal"), F.lit(c).alias("column_name"), F.col(f"t{i}").alias("inferred_type"))
            for i, c in enumerate(names)
        ]
    )
    return one_row.select(F.inline(entries))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV dataset.

    With ``schema`` the file is read directly with it. Without, the missing
    tokens become null and each column is cast to the type
    :func:`infer_csv_types` picks; that costs one extra pass over the file.
    """
    if schema is not None:
        return csv_read(spark, path, schema)
    text = _raw_text(spark, path)
    decided = {row["column_name"]: row["inferred_type"] for row in infer_csv_types(spark, path).collect()}
    casts = []
    for c in text.columns:
        kind = decided[c]
        v = F.col(f"`{c}`")
        if kind == "BOOLEAN":
            casts.append(F.when(v.isin(*TRUE_TOKENS), F.lit(True)).when(v.isin(*FALSE_TOKENS), F.lit(False)).alias(c))
        elif kind == "STRING":
            casts.append(v.alias(c))
        else:
            casts.append(v.cast(_TYPE_NAMES[kind]).alias(c))
    return text.select(casts)
