"""Ready-to-run jobs over a folder of raw racing tables.

Every function takes ``(spark, raw_root)``, where ``raw_root`` holds the six
raw tables as ``<name>.parquet`` (or ``<name>.csv``), and returns a DataFrame.
Jobs that write layers do so under a fresh folder below the session's shared
checkpoint root. Analytical jobs build silver and gold lazily in one plan, so
Catalyst prunes columns and pushes filters all the way to the raw scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import numeric_columns, text_columns
from paddock.operators import features, model, quality, ratings, stats, summaries, transforms
from paddock.operators.distributions import distributions
from paddock.operators.quarantine import split_by_key
from paddock.plans import medallion, racing
from paddock.sources.csv import csv_read, csv_sink
from paddock.sources.layers import read_layer_table, table_path, write_layer_table
from paddock.sources.parquet import parquet_scan, parquet_sink
from paddock.sources.workspace import fresh_folder
from paddock.streaming import gold_stream, ingest, running


def silver_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The six tables in their silver form, computed lazily from the raw ones."""
    return racing.clean_tables(medallion.read_tables(spark, raw_root))


def gold_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """The gold master (all columns), computed lazily from the raw tables."""
    return racing.build_gold(silver_tables(spark, raw_root)).gold


def _gold_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """The gold master for reports that only count missing values, see :func:`racing.gaps_of`."""
    return racing.build_gold(racing.gaps_of(silver_tables(spark, raw_root))).gold


def _stored(gold: DataFrame) -> DataFrame:
    """``gold``, written and read back, for jobs that go over it several times: each pass would join the tables again."""
    return write_layer_table(gold, fresh_folder(gold.sparkSession, "gold"), racing.MASTER)


def _raw(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    return read_layer_table(spark, raw_root, name)


# --- layers ---------------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Land the six raw tables in a fresh bronze layer; manifest read back."""
    return medallion.bronze_ingest(spark, raw_root, fresh_folder(spark, "bronze"))


def silver_clean(spark: SparkSession, raw_root: str) -> DataFrame:
    """Land bronze, then clean it into a fresh silver layer; manifest read back."""
    work = fresh_folder(spark, "layers")
    medallion.bronze_ingest(spark, raw_root, f"{work}/bronze").collect()
    return medallion.silver_clean(spark, f"{work}/bronze", f"{work}/silver")


def gold_master_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the 83-column gold master and return its compact view, read back."""
    return racing.gold_view(medallion.gold_master(spark, silver_tables(spark, raw_root), fresh_folder(spark, "gold")))


def gold_master_csv(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the gold master as headed CSV and return its compact view, read back by name with gold's types."""
    return racing.gold_view(medallion.gold_master(spark, silver_tables(spark, raw_root), fresh_folder(spark, "gold-csv"), "csv"))


def join_match_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows in, rows out, matched and unmatched left rows and width after each gold join."""
    return medallion.join_report(silver_tables(spark, raw_root))


def row_count_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Backbone rows against gold rows, with the count before unclassified rows are dropped."""
    return medallion.row_check(silver_tables(spark, raw_root))


def table_shapes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows and columns of each silver input and of the master after each build step."""
    return medallion.shapes(silver_tables(spark, raw_root))


def gold_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write gold, compute every report over it; manifest of the report tables."""
    work = fresh_folder(spark, "report")
    medallion.gold_master(spark, silver_tables(spark, raw_root), f"{work}/gold")
    return medallion.gold_report(spark, f"{work}/gold", f"{work}/reports")


def full_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw to bronze, silver, gold and reports in one run; the gold master read back."""
    return medallion.full_refresh(spark, raw_root, fresh_folder(spark, "refresh"))


# --- sources and sinks ---------------------------------------------------------------


def csv_sink_roundtrip(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write race results as headed CSV and read them back with the table's schema."""
    results = _raw(spark, raw_root, racing.RESULTS)
    path = f"{fresh_folder(spark, 'csv')}/{racing.RESULTS}.csv"
    csv_sink(results, path)
    return csv_read(spark, path, results.schema)


def parquet_sink_roundtrip(spark: SparkSession, raw_root: str) -> DataFrame:
    """Overwrite race results as Parquet and return them read back."""
    results = _raw(spark, raw_root, racing.RESULTS)
    path = f"{fresh_folder(spark, 'parquet')}/{racing.RESULTS}.parquet"
    return parquet_sink(results, path)


def parquet_scan_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    """The whole qualifying table with its stored schema."""
    return parquet_scan(spark, table_path(raw_root, racing.QUALIFYING))


# --- the joins one by one ---------------------------------------------------------------


def _join_steps(spark: SparkSession, raw_root: str, steps: int) -> tuple[list[str], list[DataFrame]]:
    """The silver results' columns and the joined frame after each of the first ``steps`` joins."""
    silver = silver_tables(spark, raw_root)
    master = silver[racing.RESULTS]
    results_cols = list(master.columns)
    frames = []
    small = racing.small_tables(silver, steps=steps)
    for step in racing.GOLD_STEPS[:steps]:
        master = racing.join_step(master, step, silver, silver[racing.RESULTS], small)
        frames.append(master)
    return results_cols, frames


def join_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    return _join_steps(spark, raw_root, 1)[1][-1]


def join_circuits(spark: SparkSession, raw_root: str) -> DataFrame:
    return _join_steps(spark, raw_root, 2)[1][-1]


def join_driver_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return _join_steps(spark, raw_root, 3)[1][-1]


def join_constructor_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    """After the fourth join: the results' columns, race_round and the entrant's standings columns."""
    results_cols, frames = _join_steps(spark, raw_root, 4)
    before, after = frames[-2], frames[-1]
    return after.select(*results_cols, "race_round", *after.columns[len(before.columns):])


def join_career(spark: SparkSession, raw_root: str) -> DataFrame:
    """After the fifth join: the results' columns and the career columns."""
    results_cols, frames = _join_steps(spark, raw_root, 5)
    before, after = frames[-2], frames[-1]
    return after.select(*results_cols, *after.columns[len(before.columns):])


# --- profiles and checks over gold ------------------------------------------------------


def schema_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.schema_profile(_gold_gaps(spark, raw_root))


def duplicate_count(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.duplicate_count(gold_table(spark, raw_root))


def missing_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.missing_report(_gold_gaps(spark, raw_root))


def key_cardinality(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.key_cardinality(gold_table(spark, raw_root), ["race_id", "driver_name"])


def key_multiplicity(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.key_multiplicity(gold_table(spark, raw_root), ["race_id", "driver_name"])


def range_check(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.range_check(gold_table(spark, raw_root), ["position", "qualifying_position"])


def describe_numeric(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = racing.with_delta(gold_table(spark, raw_root))
    return quality.describe_numeric(gold, ["points", racing.DELTA])


def approx_describe_numeric(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = racing.with_delta(gold_table(spark, raw_root))
    return quality.describe_numeric(gold, ["points", racing.DELTA], exact=False)


def categorical_cardinality(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.categorical_cardinality(gold_table(spark, raw_root))


def approx_categorical_cardinality(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = gold_table(spark, raw_root)
    return quality.approx_distinct_counts(gold, text_columns(gold))


def approx_key_cardinality(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.approx_distinct_counts(gold_table(spark, raw_root), ["race_id", "driver_name"], rsd=0.005)


def column_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.column_profile(gold_table(spark, raw_root))


def input_key_check(spark: SparkSession, raw_root: str) -> DataFrame:
    silver = silver_tables(spark, raw_root)
    return quality.input_key_check(silver, racing.NATURAL_KEYS)


def silver_key_quarantine(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store each silver table with one row per key, and beside it the rows set aside; returns the keys with such rows.

    Gold built from the accepted rows can't have more rows than the results.
    """
    folder, reports = fresh_folder(spark, "quarantine"), []
    for name, table in silver_tables(spark, raw_root).items():
        keys = racing.NATURAL_KEYS[name]
        accepted, quarantined = split_by_key(table, keys, latest="recorded_at" if name == racing.RESULTS else None)
        write_layer_table(accepted, f"{folder}/accepted", name)
        stored = write_layer_table(quarantined, f"{folder}/quarantined", name)
        race = F.col(keys[0]) if len(keys) == 2 else F.lit(None).cast("bigint")
        found = stored.select(race.alias("race_id"), F.col(keys[-1]).alias("name"), "reason")
        reports.append(found.groupBy(F.lit(name).alias("table_name"), "race_id", "name", "reason").agg(F.count("*").alias("quarantined_rows")))
    return reduce(DataFrame.unionByName, reports)


def sparse_leaky_column_cleanup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold without its sparse, near-unique text and race-outcome columns (the label kept)."""
    return features.drop_sparse_and_leaky(_stored(gold_table(spark, raw_root)))


def column_cleanup_plan(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per gold column: keep or drop, and why (sparse, near-unique text, race outcome)."""
    return features.cleanup_plan(gold_table(spark, raw_root))


# --- statistics -------------------------------------------------------------------------


def correlation_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = gold_table(spark, raw_root)
    return stats.correlation_matrix(racing.with_delta(gold), medallion.numeric_features(gold))


def target_correlation(spark: SparkSession, raw_root: str) -> DataFrame:
    return medallion.target_correlation(gold_table(spark, raw_root))


def gold_distributions(spark: SparkSession, raw_root: str) -> DataFrame:
    """How the values of every numeric gold column spread over ten bins, and how many of each bin's rows are podiums."""
    wide = racing.with_delta(gold_table(spark, raw_root))
    return distributions(wide, numeric_columns(wide), racing.LABEL)


def position_correlation(spark: SparkSession, raw_root: str) -> DataFrame:
    return medallion.target_correlation(gold_table(spark, raw_root), "position", ascending=True)


def mutual_information(spark: SparkSession, raw_root: str) -> DataFrame:
    return medallion.mutual_information(gold_table(spark, raw_root))


def feature_ranking(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = gold_table(spark, raw_root)
    return medallion.feature_ranking(_stored(gold.select(*numeric_columns(gold))))


def podium_classifier(spark: SparkSession, raw_root: str) -> DataFrame:
    columns = ["race_id", "driver_name", racing.LABEL, *model.PRE_RACE_FEATURES]
    return model.podium_probabilities(_stored(gold_table(spark, raw_root).select(*columns)))


# --- summaries --------------------------------------------------------------------------


def driver_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.driver_summary(gold_table(spark, raw_root))


def driver_tiers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers split into elite, midfield and backmarkers by finish, qualifying place, podium rate and points."""
    measures = ["avg_finish", "avg_qualifying", "podium_rate", "avg_points"]
    drivers = driver_summary(spark, raw_root).select("driver_name", *measures)
    return ratings.tiers(drivers, measures, "avg_finish", ["elite", "midfield", "backmarker"])


def constructor_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.constructor_summary(gold_table(spark, raw_root))


def circuit_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.circuit_summary(gold_table(spark, raw_root))


def class_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.class_counts(gold_table(spark, raw_root), racing.LABEL)


def class_percentages(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.class_percentages(gold_table(spark, raw_root), racing.LABEL)


def driver_win_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.driver_win_rate(gold_table(spark, raw_root))


def driver_season_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.season_consistency(gold_table(spark, raw_root))


def qualifying_vs_finish(spark: SparkSession, raw_root: str) -> DataFrame:
    return summaries.finish_by_qualifying(gold_table(spark, raw_root), racing.LABEL)


def driver_dnf_ratio(spark: SparkSession, raw_root: str) -> DataFrame:
    """From the results themselves: gold has already dropped entries without a position."""
    results = silver_tables(spark, raw_root)[racing.RESULTS]
    return summaries.driver_dnf_ratio(features.latest_entries(results, ["status"]))


def driver_rolling_form(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.rolling_form(gold_table(spark, raw_root))


def qualifying_delta_features(spark: SparkSession, raw_root: str) -> DataFrame:
    return features.qualifying_deltas(gold_table(spark, raw_root))


def preview_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """The first ten rows of the driver summary, in its order."""
    summary = summaries.driver_summary(gold_table(spark, raw_root))
    top = summary.where(F.col("summary_rank") <= 10)
    return top.select(F.col("summary_rank").alias("preview_rank"), *[c for c in summary.columns if c != "summary_rank"])


# --- row-level transforms ---------------------------------------------------------------


def fill_sentinel(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.fill_sentinel(_raw(spark, raw_root, racing.QUALIFYING), racing.SENTINEL_FILLED[racing.QUALIFYING])


def fill_zero(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = gold_table(spark, raw_root)
    cols = [c for c in numeric_columns(gold) if c != racing.LABEL]
    return transforms.fill_zero(gold.select(*cols))


def alias_key(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.alias_key(_raw(spark, raw_root, racing.RESULTS), "race_id", "race_round")


def drop_null_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.drop_null_rows(_raw(spark, raw_root, racing.RESULTS), ["position"])


def podium_flag(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.podium_flag(_raw(spark, raw_root, racing.RESULTS), "position", racing.LABEL)


def position_delta(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = transforms.position_delta(gold_table(spark, raw_root), "qualifying_position", "position", racing.DELTA)
    return gold.select("race_id", "driver_name", "qualifying_position", "position", racing.DELTA)


def select_by_type(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.select_by_type(gold_table(spark, raw_root), "text")


def split_features_label(spark: SparkSession, raw_root: str) -> DataFrame:
    return transforms.split_features_label(gold_table(spark, raw_root), racing.LABEL)


def sort_by_metric(spark: SparkSession, raw_root: str) -> DataFrame:
    results = _raw(spark, raw_root, racing.RESULTS)
    keys = ["race_id", "driver_name", "recorded_at"]
    # The remaining columns break any tie left, so that the ranks are deterministic.
    rest = [c for c in results.columns if c not in keys + ["points"]]
    return transforms.sort_by_metric(results, "points", ascending=False, tie_breakers=keys + rest, rank_name="sort_rank")


# --- streams ----------------------------------------------------------------------------


def streaming_results_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream race results into a fresh bronze folder until the feed is drained; bronze read back."""
    return ingest.ingest_results_stream(spark, raw_root, fresh_folder(spark, "stream-bronze"))


def streaming_gold_master(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build gold micro-batch by micro-batch from streamed results; the gold view read back."""
    silver = silver_tables(spark, raw_root)
    out = gold_stream.gold_from_stream(spark, raw_root, silver, fresh_folder(spark, "stream-gold"))
    return racing.gold_view(out)


def _gold_folder(spark: SparkSession, raw_root: str) -> str:
    work = fresh_folder(spark, "stream-source")
    medallion.gold_master(spark, silver_tables(spark, raw_root), work)
    return table_path(work, racing.MASTER)


def streaming_driver_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running driver summary over gold rows streamed from the written gold table."""
    source = _gold_folder(spark, raw_root)
    return running.driver_summary_stream(spark, source, fresh_folder(spark, "stream-summary"))


def streaming_class_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running podium label counts and shares over gold rows streamed from the written gold table."""
    source = _gold_folder(spark, raw_root)
    return running.class_counts_stream(spark, source, fresh_folder(spark, "stream-classes"))
