"""Names that mean the same despite different spelling."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_name(name: str, ignored_endings: Sequence[str] = ()) -> str:
    """``name`` in composed characters and lower case, single spaces inside and none around; accents stay.

    Of ``ignored_endings``, given in that form, one is left out.
    """
    plain = " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold()).split())
    return next((plain.removesuffix(e).rstrip() for e in ignored_endings if plain.endswith(e)), plain)


def matching_names(rows: DataFrame, column: str, records: DataFrame, record_column: str, ignored_endings: Sequence[str] = ()) -> DataFrame:
    """Each different name in ``rows`` with every different name in ``records`` that agrees with it.

    Returns ``results_name, record_name, match, rows``: ``match`` is ``exact``, ``spelling`` or, without a record,
    ``none``; ``rows`` counts the rows with that name. Null names are left out. Spark has no function for
    composed characters, so the canonical form is worked out in Python, once per different name.
    """

    @F.pandas_udf("string")
    def canonical(names: pd.Series) -> pd.Series:
        return names.map(lambda n: canonical_name(n, ignored_endings))

    names = rows.groupBy(F.col(column).alias("results_name")).agg(F.count("*").alias("rows")).where("results_name is not null")
    known = records.select(F.col(record_column).alias("record_name")).where("record_name is not null").distinct()
    pairs = names.withColumn("key", canonical("results_name")).join(known.withColumn("key", canonical("record_name")), "key", "left")
    match = F.when(F.col("record_name").isNull(), "none").when(F.col("record_name") == F.col("results_name"), "exact").otherwise("spelling")
    return pairs.select("results_name", "record_name", match.alias("match"), "rows")
