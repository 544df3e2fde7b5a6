"""Layer jobs of the racing warehouse: raw -> bronze -> silver -> gold -> reports.

Each job reads its input layer, writes its output layer with overwrite
semantics and returns a small manifest or the table read back, so that a run
can be checked without trusting in-memory state. A layer root is any folder
all executors can reach; tables live at ``<root>/<name>.parquet`` (or
``.csv``).
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import numeric_columns
from paddock.operators import quality, stats, summaries
from paddock.operators.ranking import ranked_report
from paddock.plans import racing
from paddock.sources.layers import layer_manifest, read_layer_table, write_layer_table


def read_tables(spark: SparkSession, root: str, names: Sequence[str] = racing.TABLES) -> dict[str, DataFrame]:
    """Open every named layer table. Paths are resolved here, so a missing table fails before any write."""
    return {name: read_layer_table(spark, root, name) for name in names}


def bronze_ingest(spark: SparkSession, raw_root: str, bronze_root: str, names: Sequence[str] = racing.TABLES) -> DataFrame:
    """Land each raw table unchanged in bronze and return ``table_name, row_count, column_count`` read back.

    All inputs are opened before the first write, so a missing input fails
    the job with nothing written. Bronze keeps names, order, values, repeats
    and nulls exactly as delivered.
    """
    raw = read_tables(spark, raw_root, names)
    for name, df in raw.items():
        write_layer_table(df, bronze_root, name)
    return layer_manifest(spark, bronze_root, list(names))


def silver_clean(spark: SparkSession, bronze_root: str, silver_root: str, names: Sequence[str] = racing.TABLES) -> DataFrame:
    """Standardise column names and fill qualifying-time gaps; return the silver manifest read back."""
    bronze = read_tables(spark, bronze_root, names)
    for name, df in racing.clean_tables(bronze).items():
        write_layer_table(df, silver_root, name)
    return layer_manifest(spark, silver_root, list(names))


def join_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in, rows out, matched and unmatched left rows and width after each gold join."""
    widths = racing.step_widths(silver)
    entries, before = [], F.col("base")
    for i, step in enumerate(racing.GOLD_STEPS, start=1):
        after, matched = F.col(f"rows_{i}"), F.col(f"matched_{i}")
        cells = {
            "step": F.lit(i), "join_name": F.lit(step.name), "left_rows": before, "output_rows": after, "matched_rows": matched,
            "unmatched_rows": before - matched, "extra_rows": after - before, "columns_after": F.lit(widths[i]),
        }
        entries.append(F.struct(*[(c if n == "join_name" else c.cast("bigint")).alias(n) for n, c in cells.items()]))
        before = after
    return racing.join_counts(silver).select(F.inline(F.array(*entries)))


def row_check(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Backbone rows against gold rows, with the count before unclassified rows are dropped."""
    last = f"rows_{len(racing.GOLD_STEPS)}"
    return racing.join_counts(silver).select(
        F.col("base").alias("expected_rows"), F.col(last).alias("rows_before_drop"), F.col("gold").alias("actual_rows"), (F.col("base") == F.col("gold")).alias("ok")
    )


def shapes(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of each silver table and of the master after each build step."""
    widths = racing.step_widths(silver)
    steps = ["base", *[f"rows_{i}" for i in range(1, len(racing.GOLD_STEPS) + 1)], "gold"]
    names = ["base", *[f"after_{step.name}" for step in racing.GOLD_STEPS], "gold"]
    built = [
        F.struct(F.lit(n).alias("stage"), F.col(c).alias("row_count"), F.lit(w).cast("bigint").alias("column_count")) for n, c, w in zip(names, steps, widths)
    ]
    table = racing.join_counts(silver).select(F.inline(F.array(*built)))
    for name in racing.TABLES:
        table = table.unionByName(quality.table_shape(silver[name], name))
    order = F.create_map(*[x for i, name in enumerate([*racing.TABLES, *names], start=1) for x in (F.lit(name), F.lit(i))])
    return table.select(order[F.col("stage")].cast("bigint").alias("stage_order"), "stage", "row_count", "column_count")


def gold_master(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str, fmt: str = "parquet") -> DataFrame:
    """Build gold from silver tables, overwrite ``master_table`` in ``gold_root`` and return it as read back.

    A row count that differs from the backbone's is only warned about; :func:`join_report` tells which join did it.
    """
    gold = write_layer_table(racing.build_gold(silver).gold, gold_root, racing.MASTER, fmt)
    expected, actual = silver[racing.RESULTS].count(), gold.count()
    if expected != actual:
        warnings.warn(f"gold has {actual} rows, the race results {expected}: joins or unclassified results changed the count", stacklevel=2)
    return gold


def gold_layer(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """:func:`gold_master` reading its inputs from a silver layer."""
    return gold_master(spark, read_tables(spark, silver_root), gold_root)


# --- the gold report -------------------------------------------------------------------


def numeric_features(gold: DataFrame) -> list[str]:
    """Numeric gold columns plus the places-gained delta, in gold order (the label included)."""
    return numeric_columns(racing.with_delta(gold))


def target_correlation(gold: DataFrame, target: str = racing.LABEL, ascending: bool = False) -> DataFrame:
    """Each numeric column's correlation with ``target``, ranked (nulls last, ties by column name)."""
    wide = racing.with_delta(gold)
    corr = stats.correlation_with(wide, numeric_columns(wide), target)
    key = F.col("corr").asc_nulls_last() if ascending else F.col("corr").desc_nulls_last()
    return ranked_report(corr, [key, F.col("column_name").asc()], "corr_rank")


def mutual_information(gold: DataFrame) -> DataFrame:
    """Mutual information of each zero-filled numeric feature with the podium label, highest first."""
    wide = racing.with_delta(gold)
    features = [c for c in numeric_columns(wide) if c != racing.LABEL]
    mi = stats.mutual_information(wide, features, racing.LABEL, k=3)
    return ranked_report(mi, [F.col("mi").desc(), F.col("feature").asc()], "mi_rank")


def feature_ranking(gold: DataFrame) -> DataFrame:
    """Per feature: label correlation (before any fill) and mutual information, ranked by the latter."""
    wide = racing.with_delta(gold)
    features = [c for c in numeric_columns(wide) if c != racing.LABEL]
    corr = stats.correlation_with(wide, features, racing.LABEL).withColumnRenamed("column_name", "feature")
    mi = stats.mutual_information(wide, features, racing.LABEL, k=3)
    joined = corr.join(mi, "feature").select(
        "feature", F.col("corr").alias("corr_with_label"), F.col("mi").alias("mutual_information")
    )
    ranked = ranked_report(joined, [F.col("mutual_information").desc(), F.col("feature").asc()], "rank_by_mi")
    return ranked.select("feature", "corr_with_label", "mutual_information", "rank_by_mi")


def report_builders() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The gold report, in the order a reader goes through it: health checks, summaries, rankings."""
    keys = list(racing.NATURAL_KEYS[racing.RESULTS])
    return {
        "schema_profile": quality.schema_profile,
        "duplicate_count": quality.duplicate_count,
        "missing_report": quality.missing_report,
        "key_cardinality": lambda g: quality.key_cardinality(g, keys),
        "key_multiplicity": lambda g: quality.key_multiplicity(g, keys),
        "range_check": lambda g: quality.range_check(g, ["position", "qualifying_position"]),
        "describe_numeric": lambda g: quality.describe_numeric(racing.with_delta(g), ["points", racing.DELTA]),
        "categorical_cardinality": quality.categorical_cardinality,
        "class_counts": lambda g: summaries.class_counts(g, racing.LABEL),
        "class_percentages": lambda g: summaries.class_percentages(g, racing.LABEL),
        "driver_summary": summaries.driver_summary,
        "constructor_summary": summaries.constructor_summary,
        "circuit_summary": summaries.circuit_summary,
        "correlation_matrix": lambda g: stats.correlation_matrix(racing.with_delta(g), numeric_features(g)),
        "target_correlation": target_correlation,
        "position_correlation": lambda g: target_correlation(g, "position", ascending=True),
        "feature_ranking": feature_ranking,
    }


def gold_report(spark: SparkSession, gold_root: str, report_root: str) -> DataFrame:
    """Compute every report over the written gold table and store each as a Parquet table.

    Gold is read from its layer, whichever format it has there. Each report reads the columns that it needs;
    a cached copy of all columns would take more disk than gold itself where memory is short.
    Returns ``report_order, report_name, row_count`` read back from the report layer.
    """
    gold = read_layer_table(spark, gold_root, racing.MASTER)
    names = []
    for name, build in report_builders().items():
        write_layer_table(build(gold), report_root, name)
        names.append(name)
    manifest = layer_manifest(spark, report_root, names)
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return manifest.select(
        order[F.col("table_name")].cast("bigint").alias("report_order"),
        F.col("table_name").alias("report_name"),
        "row_count",
    )


def full_refresh(spark: SparkSession, raw_root: str, work_root: str) -> DataFrame:
    """Rebuild bronze, silver, gold and the gold report under ``work_root``, in that order.

    A failing stage raises and stops the run; later stages keep whatever they
    held before. A rerun starts again from the raw tables and overwrites every
    layer. Returns the gold master as read back from the gold layer.
    """
    bronze_root = f"{work_root}/bronze"
    silver_root = f"{work_root}/silver"
    gold_root = f"{work_root}/gold"
    report_root = f"{work_root}/reports"
    bronze_ingest(spark, raw_root, bronze_root).collect()
    silver_clean(spark, bronze_root, silver_root).collect()
    gold_layer(spark, silver_root, gold_root)
    gold_report(spark, gold_root, report_root).collect()
    return racing.gold_view(read_layer_table(spark, gold_root, racing.MASTER))
