"""The racing results warehouse, configured from the generic operators.

Six raw feeds (race results, qualifying, driver and constructor standings,
circuit facts and career records) become one gold ``master_table`` at the
grain of the results: five left enrichment joins onto the results, a podium
label, and the unclassified rows dropped.

Scale notes for the join plan:

* qualifying and both standings are fact tables that grow with the results.
  A race has a few dozen rows in each, so rows meet by race alone, and driver
  or entrant are compared there: the ever wider left side is moved and sorted
  once for all three joins;
* circuit facts are a fixed list and career records are one row per person;
  both are measured and broadcast only when below the broadcast bound. The
  circuit join is the skewed one (one circuit hosts about a tenth of all
  races), which a broadcast avoids entirely;
* career records above the bound are first dealt to the races that the person
  entered, by the names alone, and then meet the results by race like the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import missing, quoted
from paddock.operators.joins import DEFAULT_BROADCAST_BYTES, enrich, measured_bytes
from paddock.operators.transforms import (
    alias_key,
    drop_null_rows,
    fill_sentinel,
    podium_flag,
    standardize_columns,
)

RESULTS = "race_results"
QUALIFYING = "qualifying_results"
DRIVER_STANDINGS = "driver_standings"
CONSTRUCTOR_STANDINGS = "constructor_standings"
CIRCUITS = "circuits_metadata"
CAREERS = "historical_drivers"

TABLES = (RESULTS, QUALIFYING, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS, CIRCUITS, CAREERS)

# Declared schemas of the raw feeds, used for streams and for CSV inputs with known types.
SCHEMAS = {
    RESULTS: (
        "race_id BIGINT, season BIGINT, round BIGINT, race_name STRING, race_date STRING, circuit STRING, "
        "driver_name STRING, driver_number BIGINT, team STRING, grid BIGINT, position BIGINT, points BIGINT, "
        "laps BIGINT, status STRING, race_time STRING, fastest_lap STRING, recorded_at TIMESTAMP"
    ),
    QUALIFYING: (
        "race_id BIGINT, season BIGINT, round BIGINT, circuit STRING, driver_name STRING, driver_number BIGINT, "
        "team STRING, qualifying_position BIGINT, q1_time STRING, q2_time STRING, q3_time STRING, "
        "best_time STRING, gap_to_pole DOUBLE, laps BIGINT"
    ),
    DRIVER_STANDINGS: (
        "race_round BIGINT, position BIGINT, driver_name STRING, team STRING, nationality STRING, "
        "total_points BIGINT, wins BIGINT, podiums BIGINT, pole_positions BIGINT, fastest_laps BIGINT, "
        "dnfs BIGINT, races_completed BIGINT, points_per_race DOUBLE"
    ),
    CONSTRUCTOR_STANDINGS: (
        "race_round BIGINT, position BIGINT, constructor STRING, engine STRING, team_principal STRING, "
        "driver_lineup STRING, total_points BIGINT, wins BIGINT, podiums BIGINT, pole_positions BIGINT, "
        "fastest_laps BIGINT, dnfs BIGINT, races_entered BIGINT"
    ),
    CIRCUITS: (
        "circuit_name STRING, city STRING, country STRING, circuit_length_km DOUBLE, total_laps BIGINT, "
        "number_of_turns BIGINT, lap_record STRING, lap_record_holder STRING, lap_record_year BIGINT, "
        "drs_zones BIGINT, first_race_year BIGINT, circuit_type STRING, elevation_change_m BIGINT, "
        "race_distance_km DOUBLE"
    ),
    CAREERS: (
        "driver_name STRING, nationality STRING, last_team STRING, birth_year BIGINT, debut_year BIGINT, "
        "last_active_year BIGINT, career_length_years BIGINT, race_wins BIGINT, pole_positions BIGINT, "
        "podiums BIGINT, fastest_laps BIGINT, championships BIGINT, estimated_race_starts BIGINT, "
        "win_rate_percent DOUBLE, podium_rate_percent DOUBLE, career_status STRING"
    ),
}


def schema(name: str) -> T.StructType:
    """The declared schema of raw table ``name`` as a StructType."""
    return T.StructType.fromDDL(SCHEMAS[name])


# Natural key of each table (one row per key is expected, never enforced).
NATURAL_KEYS = {
    RESULTS: ("race_id", "driver_name"),
    QUALIFYING: ("race_id", "driver_name"),
    DRIVER_STANDINGS: ("race_round", "driver_name"),
    CONSTRUCTOR_STANDINGS: ("race_round", "constructor"),
    CIRCUITS: ("circuit_name",),
    CAREERS: ("driver_name",),
}

# Qualifying times that are missing for drivers knocked out of an earlier part.
SENTINEL_FILLED = {QUALIFYING: ("q2_time", "q3_time")}

LABEL = "is_podium"
DELTA = "grid_to_finish_delta"
MASTER = "master_table"


@dataclass(frozen=True)
class JoinStep:
    """One enrichment join of the gold build."""

    name: str
    table: str
    left_on: tuple[str, ...]
    right_on: tuple[str, ...]
    suffixes: tuple[str, str]
    broadcast: bool = False


GOLD_STEPS = (
    JoinStep("qualifying", QUALIFYING, ("race_id", "driver_name"), ("race_id", "driver_name"), ("", "_qual")),
    JoinStep("circuits", CIRCUITS, ("circuit",), ("circuit_name",), ("_x", "_y"), broadcast=True),
    JoinStep(
        "driver_standings",
        DRIVER_STANDINGS,
        ("race_round", "driver_name"),
        ("race_round", "driver_name"),
        ("", "_driver_standings"),
    ),
    JoinStep(
        "constructor_standings",
        CONSTRUCTOR_STANDINGS,
        ("race_round", "team"),
        ("race_round", "constructor"),
        ("", "_constructor"),
    ),
    JoinStep("career", CAREERS, ("driver_name",), ("driver_name",), ("", "_career"), broadcast=True),
)

# The compact view of gold that jobs return; the stored table keeps every column.
GOLD_VIEW_COLUMNS = (
    "race_id", "season", "round", "race_name", "race_date", "circuit", "driver_name", "driver_number",
    "team", "grid", "position", "points", "laps", "status", "race_time", "fastest_lap", "recorded_at",
    "team_qual", "qualifying_position", "q1_time", "q2_time", "q3_time", "best_time", "gap_to_pole",
    "laps_qual", "circuit_name", "country", "circuit_length_km", "total_laps", "number_of_turns",
    "drs_zones", "circuit_type", "race_distance_km", "race_round", "position_driver_standings",
    "team_driver_standings", "nationality", "total_points", "wins", "podiums", "dnfs", "points_per_race",
    "position_constructor", "constructor", "total_points_constructor", "wins_constructor",
    "podiums_constructor", "races_entered", "nationality_career", "podiums_career", "championships",
    "win_rate_percent", "career_status", "is_podium",
)


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """Silver form of one bronze table: standardised names, sentinel-filled qualifying gaps."""
    out = standardize_columns(df)
    if name in SENTINEL_FILLED:
        out = fill_sentinel(out, SENTINEL_FILLED[name])
    return out


def clean_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: clean_table(name, df) for name, df in bronze.items()}


def gaps_of(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The silver tables for counts of missing values: present texts and numbers are all alike, so they take no room to move.

    The keys of the joins and the finishing position stay as they are, so gold built from these tables has the
    same rows, columns, types and gaps.
    """
    kept = {name: set(keys) for name, keys in NATURAL_KEYS.items()}
    kept[RESULTS] |= {"position", *(c for step in GOLD_STEPS for c in step.left_on)}

    def alike(df: DataFrame, column: str) -> Column:
        dtype = df.schema[column].dataType
        if not isinstance(dtype, (T.StringType, T.NumericType)):
            return quoted(column)
        value = F.lit("" if isinstance(dtype, T.StringType) else 0).cast(dtype)
        return F.when(~missing(df, column), value).alias(column)

    return {name: df.select(*[quoted(c) if c in kept[name] else alike(df, c) for c in df.columns]) for name, df in silver.items()}


@dataclass
class StepCounts:
    """Row counts observed while the gold build runs, one observation per join."""

    base: Observation
    steps: list[tuple[JoinStep, Observation, int]] = field(default_factory=list)
    before_drop: Observation | None = None
    gold: Observation | None = None


@dataclass
class GoldBuild:
    """The lazy gold plan, and, when observed, the counts gathered by its first action."""

    joined: DataFrame
    gold: DataFrame
    widths: list[int]
    counts: StepCounts | None = None


def _observed(df: DataFrame, name: str, flag: str | None = None) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if flag:
        metrics.append(F.count_if(~F.col(flag)).alias("unmatched"))
    return df.observe(obs, *metrics), obs


def small_tables(silver: Mapping[str, DataFrame], max_bytes: int = DEFAULT_BROADCAST_BYTES, steps: int = len(GOLD_STEPS)) -> set[str]:
    """The tables of the first ``steps`` joins that may be broadcast and have at most ``max_bytes``."""
    return {s.table for s in GOLD_STEPS[:steps] if s.broadcast and measured_bytes(silver[s.table]) <= max_bytes}


def _by_race(results: DataFrame, records: DataFrame, name: str) -> DataFrame:
    """``records`` of people, once for each race that they entered, with its ``race_id``."""
    entered = results.select("race_id", F.col(name).alias("__entered")).distinct()
    return entered.join(records, F.col("__entered").eqNullSafe(records[name])).drop("__entered")


def join_step(
    master: DataFrame, step: JoinStep, silver: Mapping[str, DataFrame], results: DataFrame, small: Collection[str], match_flag: str | None = None
) -> DataFrame:
    """``master``, made from ``results``, after one more join; tables named in ``small`` are broadcast."""
    if step.left_on[0] == "race_round" and "race_round" not in master.columns:
        master = alias_key(master, "race_id", "race_round")
    right, left_on, right_on = silver[step.table], step.left_on, step.right_on
    if step.table in small:
        right = F.broadcast(right)
    elif step.table == CAREERS:
        right = _by_race(results, right, *right_on)
        left_on = right_on = ("race_id", *right_on)
    elif step is GOLD_STEPS[0]:
        # A shuffle join at every size: it spreads the results over the cluster for all later steps.
        right = right.hint("merge")
    return enrich(master, right, left_on, right_on, suffixes=step.suffixes, match_flag=match_flag, meet_on_first=True)


def build_gold(
    silver: Mapping[str, DataFrame],
    observe: bool = False,
    small: Collection[str] | None = None,
    results: DataFrame | None = None,
) -> GoldBuild:
    """Join the five silver tables onto the results, label podiums and drop unclassified rows.

    With ``observe`` the plan carries row counters (rows in and out of each
    join, and unmatched left rows) that are filled by the first action on
    ``gold``. Without it, Catalyst is free to push the null-position filter
    down to the results scan. ``results`` replaces the silver results as the
    left side (a micro-batch of a stream, for instance). ``small`` names the
    tables to broadcast; by default :func:`small_tables` measures them.
    """
    results = silver[RESULTS] if results is None else results
    small = small_tables(silver) if small is None else small
    master = results
    widths = [len(master.columns)]
    counts = None
    if observe:
        master, base_obs = _observed(master, "gold_base")
        counts = StepCounts(base=base_obs)
    for step in GOLD_STEPS:
        flag = "__step_matched" if observe else None
        master = join_step(master, step, silver, results, small, flag)
        if observe:
            master, obs = _observed(master, f"gold_{step.name}", flag)
            master = master.drop(flag)
            counts.steps.append((step, obs, len(master.columns)))
        widths.append(len(master.columns))
    labelled = podium_flag(master, "position", LABEL)
    gold = drop_null_rows(labelled, ["position"])
    if observe:
        labelled, counts.before_drop = _observed(labelled, "gold_before_drop")
        gold = drop_null_rows(labelled, ["position"])
        gold, counts.gold = _observed(gold, "gold_rows")
    widths.append(len(gold.columns))
    return GoldBuild(joined=master, gold=gold, widths=widths, counts=counts)


def join_counts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row that counts the gold build without doing it.

    ``base`` are the results, ``matched_i`` and ``rows_i`` the rows that find a match in the i-th join and
    those that leave it, ``gold`` the rows left without unclassified results. All join keys are columns of the
    results, so it is enough to know how often each key occurs on the right side: a result that meets keys of 2 and
    3 rows becomes 6. Only key columns are read, and no row is multiplied.
    """
    keys = sorted({"race_id" if c == "race_round" else c for step in GOLD_STEPS for c in step.left_on})
    rows = silver[RESULTS].select(*keys, F.col("position").isNotNull().alias("__classified"))
    so_far, sums = F.lit(1), [F.count("*").alias("base")]
    for i, step in enumerate(GOLD_STEPS, start=1):
        names = [f"__k{i}_{j}" for j in range(len(step.right_on))]
        of_key = silver[step.table].groupBy(*[F.col(c).alias(n) for c, n in zip(step.right_on, names)]).agg(F.count("*").alias(f"__n{i}"))
        same = F.lit(True)
        for left, name in zip(step.left_on, names):
            same &= F.col("race_id" if left == "race_round" else left).eqNullSafe(F.col(name))
        rows = rows.join(of_key, same, "left").drop(*names)
        found = F.col(f"__n{i}")
        sums.append(F.sum(F.when(found.isNotNull(), so_far).otherwise(0)).alias(f"matched_{i}"))
        so_far = so_far * F.coalesce(found, F.lit(1))
        sums.append(F.sum(so_far).alias(f"rows_{i}"))
    sums.append(F.sum(F.when(F.col("__classified"), so_far).otherwise(0)).alias("gold"))
    counts = rows.agg(*sums)
    return counts.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns])


def step_widths(silver: Mapping[str, DataFrame]) -> list[int]:
    """Columns of the results, after each join, and of gold."""
    return build_gold(silver, small=(CIRCUITS, CAREERS)).widths


def gold_view(gold: DataFrame) -> DataFrame:
    """The returned columns of gold, in gold order."""
    return gold.select(*GOLD_VIEW_COLUMNS)


def with_delta(gold: DataFrame) -> DataFrame:
    """Gold plus ``grid_to_finish_delta`` = qualifying_position - position (places gained)."""
    return gold.withColumn(DELTA, F.col("qualifying_position") - F.col("position"))


def declared_columns(name: str) -> list[tuple[str, str]]:
    """``(column, SQL type)`` pairs of raw table ``name``, read from its declared schema text."""
    pairs = []
    for part in SCHEMAS[name].split(","):
        column, kind = part.strip().rsplit(" ", 1)
        pairs.append((column, kind))
    return pairs


def gold_layout() -> list[tuple[str, str]]:
    """``(column, SQL type)`` of every gold column in order, derived from the schemas and join steps."""
    from paddock.operators.joins import plan_names

    columns = declared_columns(RESULTS)
    for step in GOLD_STEPS:
        if step.left_on[0] == "race_round" and "race_round" not in [c for c, _ in columns]:
            columns.append(("race_round", "BIGINT"))
        right = declared_columns(step.table)
        layout = plan_names([c for c, _ in columns], [c for c, _ in right], step.left_on, step.right_on, step.suffixes)
        kinds = dict(right)
        left_kinds = [k for _, k in columns]
        columns = list(zip(layout.left_names, left_kinds)) + [
            (new, kinds[old]) for old, new in zip(layout.right_kept, layout.right_names)
        ]
    columns.append((LABEL, "BIGINT"))
    return columns
