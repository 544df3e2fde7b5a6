"""Feature engineering over the gold master: rolling form, qualifying deltas and column cleanup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import quoted
from paddock.operators import quality
from paddock.operators.windows import rolling

FORM_WINDOW = 5

# Columns that describe the race's own outcome (or standings that already include it);
# a model predicting the podium before the start must not see them.
OUTCOME_COLUMNS = (
    "position", "points", "laps", "status", "race_time", "fastest_lap", "recorded_at",
    "position_driver_standings", "team_driver_standings", "total_points", "wins", "podiums",
    "pole_positions", "fastest_laps", "dnfs", "races_completed", "points_per_race",
    "position_constructor", "total_points_constructor", "wins_constructor", "podiums_constructor",
    "pole_positions_constructor", "fastest_laps_constructor", "dnfs_constructor", "races_entered",
)


def latest_entries(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per race and driver, with ``columns`` as recorded last: repeats and amended results collapse."""
    keys = ["race_id", "driver_name"]
    rest = [c for c in dict.fromkeys(["recorded_at", *columns]) if c not in keys]
    latest = results.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("__latest"))
    return latest.select(*keys, "__latest.*").select(*keys, *[c for c in columns if c not in keys])


def rolling_form(gold: DataFrame, size: int = FORM_WINDOW) -> DataFrame:
    """Per race and driver: the driver's average finish, points and podium rate over their last ``size`` entries.

    Entries are ordered by race date, race id and recording time; the window
    includes the current entry. ``form_entries`` says how many entries the
    averages cover (fewer than ``size`` at the start of a career).
    """
    order = [F.col("race_date").asc(), F.col("race_id").asc(), F.col("recorded_at").asc()]
    base = latest_entries(
        gold.where(F.col("driver_name").isNotNull()), ["race_date", "recorded_at", "position", "points", "is_podium"]
    )
    out = rolling(
        base,
        "driver_name",
        order,
        {
            "form_entries": F.count(F.lit(1)),
            "form_avg_finish": F.avg("position"),
            "form_avg_points": F.avg("points"),
            "form_podium_rate": F.avg("is_podium"),
        },
        size,
        position_name="entry_number",
    )
    return out.select(
        "driver_name",
        "race_id",
        "race_date",
        "recorded_at",
        "entry_number",
        "position",
        "points",
        F.col("form_entries").cast("bigint").alias("form_entries"),
        "form_avg_finish",
        "form_avg_points",
        "form_podium_rate",
    )


def qualifying_deltas(gold: DataFrame) -> DataFrame:
    """Qualifying-versus-race features per gold row.

    * ``grid_to_finish_delta`` = qualifying_position - position (places gained);
    * ``grid_gain`` = grid - position, from the actual start slot;
    * ``grid_penalty`` = grid - qualifying_position (places lost before the start);
    * ``entries`` = distinct drivers of the race in gold, and ``qualifying_percentile``
      in [0, 1] (1 = pole, 0 = last of the race's qualifying order);
    * ``teammate_qualifying_gap`` = qualifying_position minus the mean of the
      team-mates' qualifying positions in the same race (null without one).

    Race and team aggregates are grouped (combined map-side) and joined back,
    so a very large race or team never sits in one window task.
    """
    gold = latest_entries(gold, ["team", "grid", "qualifying_position", "position", "gap_to_pole"])
    q = F.col("qualifying_position")
    per_race = gold.groupBy(F.col("race_id").alias("__race")).agg(
        F.count_distinct("driver_name").alias("entries"), F.max(q).alias("__last_place")
    )
    per_team = (
        gold.where(F.col("team").isNotNull())
        .groupBy(F.col("race_id").alias("__race"), F.col("team").alias("__team"))
        .agg(F.sum(q).alias("__team_q_sum"), F.count(q).alias("__team_q_n"))
    )
    rows = gold.select(
        "race_id", "driver_name", "team", "grid", "qualifying_position", "position", "gap_to_pole"
    )
    joined = rows.join(per_race, F.col("race_id").eqNullSafe(F.col("__race")), "left").drop("__race")
    joined = joined.join(
        per_team, F.col("race_id").eqNullSafe(F.col("__race")) & (F.col("team") == F.col("__team")), "left"
    ).drop("__race", "__team")
    mates = F.col("__team_q_n") - F.when(q.isNotNull(), 1).otherwise(0)
    mates_sum = F.col("__team_q_sum") - F.coalesce(q, F.lit(0))
    return joined.select(
        "race_id",
        "driver_name",
        "team",
        "grid",
        "qualifying_position",
        "position",
        (q - F.col("position")).alias("grid_to_finish_delta"),
        (F.col("grid") - F.col("position")).alias("grid_gain"),
        (F.col("grid") - q).alias("grid_penalty"),
        "gap_to_pole",
        F.col("entries").cast("bigint").alias("entries"),
        F.when(F.col("__last_place") > 1, 1 - (q - 1) / (F.col("__last_place") - 1)).alias("qualifying_percentile"),
        F.when(q.isNotNull() & (mates > 0), q - mates_sum / mates).alias("teammate_qualifying_gap"),
    )


def cleanup_plan(
    gold: DataFrame,
    label: str = "is_podium",
    max_missing_percent: float = 50.0,
    max_distinct_share: float = 0.5,
    outcome_columns: Sequence[str] = OUTCOME_COLUMNS,
) -> DataFrame:
    """One row per column with ``action`` (keep or drop) and the ``reason``.

    A column is dropped when it is sparse (more than ``max_missing_percent``
    missing), a near-unique text column (distinct values above
    ``max_distinct_share`` of the rows, a leakage risk), or an outcome of the
    race itself. The label is always kept.
    """
    counts = quality.null_counts(gold, gold.columns)
    distinct = quality.distinct_counts(gold, gold.columns)
    types = {f.name: f.dataType.simpleString() for f in gold.schema.fields}
    is_text = F.col("column_name").isin(*[c for c, t in types.items() if t == "string"])
    outcome = F.col("column_name").isin(*outcome_columns) if outcome_columns else F.lit(False)
    missing_pct = F.lit(100.0) * F.col("nulls") / F.col("rows")
    near_unique = is_text & (F.col("distinct_count") > F.col("rows") * max_distinct_share)
    sparse = missing_pct > max_missing_percent
    reason = (
        F.when(F.col("column_name") == label, F.lit("label"))
        .when(outcome, F.lit("race outcome"))
        .when(sparse, F.lit("sparse"))
        .when(near_unique, F.lit("near-unique text"))
    )
    planned = distinct.join(counts, "column_name").withColumn("missing_percent", missing_pct)
    return planned.select(
        "ordinal",
        "column_name",
        F.when(reason.isNull() | (reason == "label"), F.lit("keep")).otherwise(F.lit("drop")).alias("action"),
        F.coalesce(reason, F.lit("kept")).alias("reason"),
        "missing_percent",
        "distinct_count",
    ).orderBy("ordinal")


def drop_sparse_and_leaky(gold: DataFrame, **limits) -> DataFrame:
    """Gold without the columns :func:`cleanup_plan` drops; rows and other values unchanged."""
    plan = cleanup_plan(gold, **limits)
    keep = [r["column_name"] for r in plan.where(F.col("action") == "keep").orderBy("ordinal").collect()]
    return gold.select(*[quoted(c) for c in keep])
