"""SQL statements (DuckDB dialect) stating what the racing jobs return, used to check them.

Every statement runs over the raw tables registered as views under their own
names (``race_results``, ``qualifying_results`` and so on) and states what a
job returns in plain relational terms: the same left joins with
``IS NOT DISTINCT FROM`` keys, the same fills, filters and aggregates. The
statements are built once, at import, from the declared schemas and join
steps, so they stay in step with the gold layout.
"""

from __future__ import annotations

from paddock.plans import racing

GOLD = racing.gold_layout()
GOLD_NAMES = [c for c, _ in GOLD]
GOLD_TYPES = dict(GOLD)
NUMERIC = {"BIGINT", "DOUBLE"}
GOLD_NUMERIC = [c for c, t in GOLD if t in NUMERIC]
GOLD_TEXT = [c for c, t in GOLD if t == "STRING"]
DELTA = racing.DELTA
RESULTS_COLUMNS = [c for c, _ in racing.declared_columns(racing.RESULTS)]
QUALIFYING_COLUMNS = [c for c, _ in racing.declared_columns(racing.QUALIFYING)]

_ALIAS = {
    racing.QUALIFYING: "q",
    racing.CIRCUITS: "c",
    racing.DRIVER_STANDINGS: "ds",
    racing.CONSTRUCTOR_STANDINGS: "cs",
    racing.CAREERS: "h",
}


def _silver_qualifying() -> str:
    cols = [
        f"coalesce({c}, '00:00.000') AS {c}" if c in racing.SENTINEL_FILLED[racing.QUALIFYING] else c
        for c in QUALIFYING_COLUMNS
    ]
    return "SELECT " + ", ".join(cols) + " FROM qualifying_results"


def _joined_select(steps: int, label: bool) -> str:
    """SELECT over race_results and the first ``steps`` joins, with gold's names (no null filter)."""
    from paddock.operators.joins import plan_names

    columns = [(c, f"r.{c}") for c in RESULTS_COLUMNS]
    joins = []
    for step in racing.GOLD_STEPS[:steps]:
        if step.left_on[0] == "race_round" and "race_round" not in [n for n, _ in columns]:
            columns.append(("race_round", "r.race_id"))
        alias = _ALIAS[step.table]
        right = [c for c, _ in racing.declared_columns(step.table)]
        layout = plan_names([n for n, _ in columns], right, step.left_on, step.right_on, step.suffixes)
        columns = [(new, expr) for (old, expr), new in zip(columns, layout.left_names)]
        columns += [(new, f"{alias}.{old}") for old, new in zip(layout.right_kept, layout.right_names)]
        source = "silver_qualifying" if step.table == racing.QUALIFYING else step.table
        left_exprs = {n: e for n, e in columns}
        on = " AND ".join(
            f"{left_exprs.get(lk, 'r.' + lk)} IS NOT DISTINCT FROM {alias}.{rk}"
            for lk, rk in zip(step.left_on, step.right_on)
        )
        joins.append(f"LEFT JOIN {source} {alias} ON {on}")
    select = [f"{expr} AS {name}" for name, expr in columns]
    if label:
        select.append("CAST(CASE WHEN r.position <= 3 THEN 1 ELSE 0 END AS BIGINT) AS is_podium")
    return "SELECT " + ", ".join(select) + " FROM race_results r " + " ".join(joins)


# Common table expressions: silver qualifying, the joined master, and gold (classified rows only).
GOLD_MASTER_CTES = (
    f"silver_qualifying AS ({_silver_qualifying()}), "
    f"joined AS ({_joined_select(len(racing.GOLD_STEPS), label=True)}), "
    "gold AS (SELECT * FROM joined WHERE position IS NOT NULL)"
)


def with_gold(body: str) -> str:
    """``body`` (a SELECT that may read ``gold``, ``joined`` or ``silver_qualifying``) with gold's CTEs."""
    return f"WITH {GOLD_MASTER_CTES} {body}"


def _ranked(inner: str, order: str, rank: str, columns: str = "*") -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {rank}, {columns} FROM ({inner}) t"


def _corr(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 "
        f"AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
        f"THEN greatest(-1.0, least(1.0, corr({y}, {x}))) END"
    )


def _with_delta_columns() -> list[str]:
    return GOLD_NUMERIC + [DELTA]


GOLD_WITH_DELTA = f"SELECT *, qualifying_position - position AS {DELTA} FROM gold"

GOLD_VIEW_SQL = with_gold("SELECT " + ", ".join(racing.GOLD_VIEW_COLUMNS) + " FROM gold")

DRIVER_SUMMARY_BODY = (
    "SELECT driver_name, avg(position) AS avg_finish, avg(qualifying_position) AS avg_qualifying, "
    "avg(is_podium) AS podium_rate, avg(points) AS avg_points, CAST(count(race_id) AS BIGINT) AS races "
    "FROM gold WHERE driver_name IS NOT NULL GROUP BY driver_name"
)
DRIVER_SUMMARY_SQL = with_gold(
    _ranked(DRIVER_SUMMARY_BODY, "avg_finish ASC NULLS LAST, driver_name", "summary_rank")
)
DRIVER_SUMMARY_UNRANKED_SQL = with_gold(DRIVER_SUMMARY_BODY)
PREVIEW_ROWS_SQL = with_gold(
    "SELECT * FROM ("
    + _ranked(DRIVER_SUMMARY_BODY, "avg_finish ASC NULLS LAST, driver_name", "preview_rank")
    + ") p WHERE preview_rank <= 10"
)
CONSTRUCTOR_SUMMARY_SQL = with_gold(
    _ranked(
        "SELECT team, avg(position) AS avg_finish, avg(points) AS avg_points, avg(is_podium) AS podium_rate "
        "FROM gold WHERE team IS NOT NULL GROUP BY team",
        "avg_points DESC NULLS LAST, team",
        "summary_rank",
    )
)
CIRCUIT_SUMMARY_SQL = with_gold(
    _ranked(
        "SELECT circuit, avg(position) AS avg_finish, avg(qualifying_position - position) AS avg_overtakes, "
        "CAST(count(race_id) AS BIGINT) AS races FROM gold WHERE circuit IS NOT NULL GROUP BY circuit",
        "avg_overtakes DESC NULLS LAST, circuit",
        "summary_rank",
    )
)
CLASS_COUNTS_BODY = (
    "SELECT is_podium, CAST(count(*) AS BIGINT) AS row_count FROM gold WHERE is_podium IS NOT NULL GROUP BY is_podium"
)
CLASS_COUNTS_SQL = with_gold(_ranked(CLASS_COUNTS_BODY, "row_count DESC, is_podium", "count_rank"))
CLASS_PERCENTAGES_SQL = with_gold(
    f"SELECT is_podium, 100.0 * row_count / sum(row_count) OVER () AS percent FROM ({CLASS_COUNTS_BODY}) t"
)
STREAMING_CLASS_COUNTS_SQL = with_gold(
    f"SELECT is_podium, row_count, 100.0 * row_count / sum(row_count) OVER () AS percent FROM ({CLASS_COUNTS_BODY}) t"
)
DRIVER_WIN_RATE_SQL = with_gold(
    "SELECT driver_name, CAST(count(*) AS BIGINT) AS races, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins, "
    "count(*) FILTER (WHERE position = 1) / count(*) AS win_rate FROM gold WHERE driver_name IS NOT NULL "
    "GROUP BY driver_name"
)
# One row per race and driver, as recorded last; entries without a position count too.
DRIVER_DNF_RATIO_SQL = (
    "SELECT driver_name, CAST(count(*) AS BIGINT) AS races, CAST(count(*) FILTER (WHERE finished) AS BIGINT) AS finishes, "
    "CAST(count(*) FILTER (WHERE NOT finished) AS BIGINT) AS dnfs, count(*) FILTER (WHERE NOT finished) / count(*) AS dnf_ratio "
    "FROM (SELECT driver_name, coalesce(status = 'Finished' OR regexp_matches(status, '^\\+[0-9]+ Laps?$'), false) AS finished, "
    "row_number() OVER (PARTITION BY race_id, driver_name ORDER BY recorded_at DESC, status DESC) AS n "
    "FROM race_results WHERE driver_name IS NOT NULL) t WHERE n = 1 GROUP BY driver_name"
)
KEY_CARDINALITY_SQL = with_gold(
    "SELECT 'race_id' AS column_name, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM gold "
    "UNION ALL SELECT 'driver_name', CAST(count(DISTINCT driver_name) AS BIGINT) FROM gold"
)
KEY_MULTIPLICITY_SQL = with_gold(
    "SELECT CAST(n AS BIGINT) AS rows_per_key, CAST(count(*) AS BIGINT) AS key_count FROM ("
    "SELECT race_id, driver_name, count(*) AS n FROM gold WHERE race_id IS NOT NULL AND driver_name IS NOT NULL "
    "GROUP BY race_id, driver_name) t GROUP BY n"
)
RANGE_CHECK_SQL = with_gold(
    "SELECT 'position' AS column_name, min(position) AS min_value, max(position) AS max_value FROM gold "
    "UNION ALL SELECT 'qualifying_position', min(qualifying_position), max(qualifying_position) FROM gold"
)
DUPLICATE_COUNT_SQL = with_gold(
    "SELECT CAST((SELECT count(*) FROM gold) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gold) d) AS BIGINT) "
    "AS duplicate_rows"
)
ROW_COUNT_CHECK_SQL = with_gold(
    "SELECT CAST((SELECT count(*) FROM race_results) AS BIGINT) AS expected_rows, "
    "CAST((SELECT count(*) FROM joined) AS BIGINT) AS rows_before_drop, "
    "CAST((SELECT count(*) FROM gold) AS BIGINT) AS actual_rows, "
    "(SELECT count(*) FROM race_results) = (SELECT count(*) FROM gold) AS ok"
)


def _describe(value: str, name: str, source: str) -> str:
    v = f"CAST({value} AS DOUBLE)"
    return (
        f"SELECT '{name}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
        f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
        f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {source}"
    )


DESCRIBE_NUMERIC_SQL = with_gold(
    _describe("points", "points", "gold") + " UNION ALL " + _describe("qualifying_position - position", DELTA, "gold")
)

PODIUM_FLAG_SQL = "SELECT *, CAST(CASE WHEN position <= 3 THEN 1 ELSE 0 END AS BIGINT) AS is_podium FROM race_results"
ALIAS_KEY_SQL = "SELECT *, race_id AS race_round FROM race_results"
DROP_NULL_ROWS_SQL = "SELECT * FROM race_results WHERE position IS NOT NULL"
RACE_RESULTS_SQL = "SELECT * FROM race_results"
QUALIFYING_SQL = "SELECT * FROM qualifying_results"
FILL_SENTINEL_SQL = _silver_qualifying()
_SORT_KEYS = ["race_id", "driver_name", "recorded_at"]
SORT_BY_METRIC_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY points DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _SORT_KEYS + [c for c in RESULTS_COLUMNS if c not in _SORT_KEYS + ["points"]])
    + ") AS BIGINT) AS sort_rank FROM race_results"
)
POSITION_DELTA_SQL = with_gold(
    f"SELECT race_id, driver_name, qualifying_position, position, qualifying_position - position AS {DELTA} FROM gold"
)
SELECT_BY_TYPE_SQL = with_gold("SELECT " + ", ".join(GOLD_TEXT) + " FROM gold")
SPLIT_FEATURES_LABEL_SQL = with_gold(
    "SELECT " + ", ".join([c for c in GOLD_NUMERIC if c != racing.LABEL] + [racing.LABEL]) + " FROM gold"
)
FILL_ZERO_SQL = with_gold(
    "SELECT "
    + ", ".join(
        (f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.0) AS {c}" if GOLD_TYPES[c] == "DOUBLE" else f"coalesce({c}, 0) AS {c}")
        for c in GOLD_NUMERIC
        if c != racing.LABEL
    )
    + " FROM gold"
)


def _join_through_sql(steps: int) -> str:
    return f"WITH silver_qualifying AS ({_silver_qualifying()}) " + _joined_select(steps, label=False)


JOIN_QUALIFYING_SQL = _join_through_sql(1)
JOIN_CIRCUITS_SQL = _join_through_sql(2)
JOIN_DRIVER_STANDINGS_SQL = _join_through_sql(3)
_J4_ADDED = ["position_constructor", "constructor", "engine", "team_principal", "driver_lineup",
             "total_points_constructor", "wins_constructor", "podiums_constructor", "pole_positions_constructor",
             "fastest_laps_constructor", "dnfs_constructor", "races_entered"]
JOIN_CONSTRUCTOR_STANDINGS_SQL = (
    "SELECT " + ", ".join(RESULTS_COLUMNS + ["race_round"] + _J4_ADDED) + f" FROM ({_join_through_sql(4)}) j"
)
_J5_ADDED = [c for c in GOLD_NAMES[GOLD_NAMES.index("nationality_career"):] if c != racing.LABEL]
JOIN_CAREER_SQL = "SELECT " + ", ".join(RESULTS_COLUMNS + _J5_ADDED) + f" FROM ({_join_through_sql(5)}) j"


def _not_missing(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if GOLD_TYPES.get(c) == "DOUBLE" else f"({c} IS NOT NULL)"


def _per_column(select_for: callable, columns: list[str]) -> str:
    return " UNION ALL ".join(select_for(i, c) for i, c in columns)


def _positions(columns: list[str]) -> list[tuple[int, str]]:
    return [(GOLD_NAMES.index(c) + 1, c) for c in columns]


SCHEMA_PROFILE_SQL = with_gold(
    _per_column(
        lambda i, c: f"SELECT CAST({i} AS BIGINT) AS ordinal, '{c}' AS column_name, '{GOLD_TYPES[c]}' AS data_type, "
        f"CAST(count(*) FILTER (WHERE {_not_missing(c)}) AS BIGINT) AS non_null_count FROM gold",
        _positions(GOLD_NAMES),
    )
)
MISSING_REPORT_SQL = with_gold(
    _ranked(
        _per_column(
            lambda i, c: f"SELECT {i} AS ordinal, '{c}' AS column_name, "
            f"100.0 * count(*) FILTER (WHERE NOT {_not_missing(c)}) / count(*) AS missing_percent FROM gold",
            _positions(GOLD_NAMES),
        ),
        "missing_percent DESC, ordinal",
        "missing_rank",
        "column_name, missing_percent",
    ).replace(") t", ") t WHERE missing_percent > 0")
)


def _distinct_value(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if GOLD_TYPES.get(c) == "DOUBLE" else c


CATEGORICAL_CARDINALITY_SQL = with_gold(
    _ranked(
        _per_column(
            lambda i, c: f"SELECT {i} AS ordinal, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM gold",
            _positions(GOLD_TEXT),
        ),
        "distinct_count DESC, ordinal",
        "cardinality_rank",
        "column_name, distinct_count",
    )
)
COLUMN_PROFILE_SQL = with_gold(
    _per_column(
        lambda i, c: f"SELECT CAST({i} AS BIGINT) AS ordinal, '{c}' AS column_name, '{GOLD_TYPES[c]}' AS data_type, "
        f"CAST(count(*) FILTER (WHERE {_not_missing(c)}) AS BIGINT) AS non_null_count, "
        f"100.0 * count(*) FILTER (WHERE NOT {_not_missing(c)}) / count(*) AS missing_percent, "
        f"CAST(count(DISTINCT {_distinct_value(c)}) AS BIGINT) AS distinct_count FROM gold",
        _positions(GOLD_NAMES),
    )
)


def _correlation_rows(target: str, order: str) -> str:
    rows = _per_column(
        lambda i, c: f"SELECT '{c}' AS column_name, {_corr(c, target)} AS corr FROM gd",
        list(enumerate(_with_delta_columns())),
    )
    return f"WITH {GOLD_MASTER_CTES}, gd AS ({GOLD_WITH_DELTA}) " + _ranked(rows, order, "corr_rank")


# Ranks compare correlations rounded to 9 places, so that float noise between engines
# does not reorder columns whose correlations are equal.
TARGET_CORRELATION_SQL = _correlation_rows(racing.LABEL, "round(corr, 9) DESC NULLS LAST, column_name")
POSITION_CORRELATION_SQL = _correlation_rows("position", "round(corr, 9) ASC NULLS LAST, column_name")

INPUT_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{', '.join(keys)}' AS key_columns, "
    f"CAST((SELECT count(*) FROM {src}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {src}) k) AS BIGINT) AS distinct_keys, "
    f"CAST((SELECT count(*) FROM (SELECT {', '.join(keys)} FROM {src} GROUP BY ALL HAVING count(*) > 1) k) AS BIGINT) AS repeated_keys, "
    f"CAST((SELECT count(*) FROM {src}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src}) d) AS BIGINT) AS duplicate_rows"
    for name, keys in racing.NATURAL_KEYS.items()
    for src in [f"({_silver_qualifying()})" if name == racing.QUALIFYING else name]
)


def _manifest(names: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({len(racing.declared_columns(n))} AS BIGINT) AS column_count FROM {n}"
        for n in names
    )


LAYER_MANIFEST_SQL = _manifest(racing.TABLES)


def _shapes_sql() -> str:
    parts = [
        f"SELECT CAST({i + 1} AS BIGINT) AS stage_order, '{n}' AS stage, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({len(racing.declared_columns(n))} AS BIGINT) AS column_count FROM {n}"
        for i, n in enumerate(racing.TABLES)
    ]
    stages = ["base"] + [f"after_{s.name}" for s in racing.GOLD_STEPS]
    for k in range(len(racing.GOLD_STEPS) + 1):
        body = _join_through_sql(k) if k else "SELECT * FROM race_results"
        width = len(RESULTS_COLUMNS) if k == 0 else None
        parts.append(
            f"SELECT CAST({len(racing.TABLES) + k + 1} AS BIGINT), '{stages[k]}', CAST(count(*) AS BIGINT), "
            f"CAST({width if width else _width_after(k)} AS BIGINT) FROM ({body}) s"
        )
    parts.append(
        f"SELECT CAST({len(racing.TABLES) + len(racing.GOLD_STEPS) + 2} AS BIGINT), 'gold', CAST(count(*) AS BIGINT), "
        f"CAST({len(GOLD_NAMES)} AS BIGINT) FROM ({with_gold('SELECT * FROM gold')}) g"
    )
    return " UNION ALL ".join(parts)


def _width_after(steps: int) -> int:
    from paddock.operators.joins import plan_names

    names = list(RESULTS_COLUMNS)
    for step in racing.GOLD_STEPS[:steps]:
        if step.left_on[0] == "race_round" and "race_round" not in names:
            names.append("race_round")
        right = [c for c, _ in racing.declared_columns(step.table)]
        names = plan_names(names, right, step.left_on, step.right_on, step.suffixes).output
    return len(names)


TABLE_SHAPES_SQL = _shapes_sql()


def _match_report_sql() -> str:
    parts = []
    for k, step in enumerate(racing.GOLD_STEPS, start=1):
        before = _join_through_sql(k - 1) if k > 1 else "SELECT * FROM race_results"
        after = _join_through_sql(k)
        alias = _ALIAS[step.table]
        right = "silver_qualifying" if step.table == racing.QUALIFYING else step.table
        # Unmatched entering rows: rows of the step's output whose right key is null where the
        # left key is not, plus rows whose left key found no right row at all.
        parts.append(
            f"SELECT CAST({k} AS BIGINT) AS step, '{step.name}' AS join_name, "
            f"CAST((SELECT count(*) FROM ({before}) b) AS BIGINT) AS left_rows, "
            f"CAST((SELECT count(*) FROM ({after}) a) AS BIGINT) AS output_rows, "
            f"CAST((SELECT count(*) FROM ({before}) b WHERE EXISTS (SELECT 1 FROM {right} {alias} WHERE "
            + " AND ".join(
                f"b.{lk} IS NOT DISTINCT FROM {alias}.{rk}" for lk, rk in zip(_left_keys(step), step.right_on)
            )
            + f")) AS BIGINT) AS matched_rows, CAST({_width_after(k)} AS BIGINT) AS columns_after"
        )
    inner = " UNION ALL ".join(parts)
    return (
        f"WITH silver_qualifying AS ({_silver_qualifying()}) SELECT step, join_name, left_rows, output_rows, "
        "matched_rows, left_rows - matched_rows AS unmatched_rows, output_rows - left_rows AS extra_rows, "
        f"columns_after FROM ({inner}) t"
    )


def _left_keys(step: racing.JoinStep) -> list[str]:
    return ["race_id" if k == "race_round" else k for k in step.left_on]


JOIN_MATCH_REPORT_SQL = _match_report_sql()


DRIVER_SEASON_CONSISTENCY_SQL = with_gold(
    "SELECT driver_name, season, count(*) AS races, avg(position) AS avg_finish, stddev_samp(position) AS finish_deviation, "
    "min(position) AS best_finish, max(position) AS worst_finish FROM gold GROUP BY driver_name, season"
)
QUALIFYING_VS_FINISH_SQL = with_gold(
    "SELECT qualifying_position, count(*) AS entries, avg(position) AS avg_finish, "
    "avg(CASE WHEN position = 1 THEN 1.0 ELSE 0.0 END) AS win_rate, avg(is_podium) AS podium_rate, "
    "avg(CASE WHEN position < qualifying_position THEN 1.0 ELSE 0.0 END) AS gained_rate "
    "FROM gold WHERE qualifying_position IS NOT NULL GROUP BY qualifying_position"
)


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL, for the jobs whose result SQL can state exactly."""
    return {
        "bronze_ingest": LAYER_MANIFEST_SQL,
        "silver_clean": LAYER_MANIFEST_SQL,
        "gold_master_table": GOLD_VIEW_SQL,
        "gold_master_csv": GOLD_VIEW_SQL,
        "full_refresh": GOLD_VIEW_SQL,
        "streaming_gold_master": GOLD_VIEW_SQL,
        "layer_table_read": "SELECT * FROM circuits_metadata",
        "csv_sink": RACE_RESULTS_SQL,
        "parquet_sink": RACE_RESULTS_SQL,
        "streaming_results_ingest": RACE_RESULTS_SQL,
        "parquet_scan": QUALIFYING_SQL,
        "standardize_columns": QUALIFYING_SQL,
        "join_qualifying": JOIN_QUALIFYING_SQL,
        "join_circuits": JOIN_CIRCUITS_SQL,
        "join_driver_standings": JOIN_DRIVER_STANDINGS_SQL,
        "join_constructor_standings": JOIN_CONSTRUCTOR_STANDINGS_SQL,
        "join_career": JOIN_CAREER_SQL,
        "join_match_report": JOIN_MATCH_REPORT_SQL,
        "row_count_check": ROW_COUNT_CHECK_SQL,
        "table_shapes": TABLE_SHAPES_SQL,
        "schema_profile": SCHEMA_PROFILE_SQL,
        "duplicate_count": DUPLICATE_COUNT_SQL,
        "missing_report": MISSING_REPORT_SQL,
        "key_cardinality": KEY_CARDINALITY_SQL,
        "key_multiplicity": KEY_MULTIPLICITY_SQL,
        "range_check": RANGE_CHECK_SQL,
        "describe_numeric": DESCRIBE_NUMERIC_SQL,
        "categorical_cardinality": CATEGORICAL_CARDINALITY_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "input_key_check": INPUT_KEY_CHECK_SQL,
        "target_correlation": TARGET_CORRELATION_SQL,
        "position_correlation": POSITION_CORRELATION_SQL,
        "driver_summary": DRIVER_SUMMARY_SQL,
        "streaming_driver_summary": DRIVER_SUMMARY_UNRANKED_SQL,
        "constructor_summary": CONSTRUCTOR_SUMMARY_SQL,
        "circuit_summary": CIRCUIT_SUMMARY_SQL,
        "class_counts": CLASS_COUNTS_SQL,
        "class_percentages": CLASS_PERCENTAGES_SQL,
        "streaming_class_counts": STREAMING_CLASS_COUNTS_SQL,
        "driver_season_consistency": DRIVER_SEASON_CONSISTENCY_SQL,
        "qualifying_vs_finish": QUALIFYING_VS_FINISH_SQL,
        "driver_win_rate": DRIVER_WIN_RATE_SQL,
        "driver_dnf_ratio": DRIVER_DNF_RATIO_SQL,
        "fill_sentinel": FILL_SENTINEL_SQL,
        "fill_zero": FILL_ZERO_SQL,
        "alias_key": ALIAS_KEY_SQL,
        "drop_null_rows": DROP_NULL_ROWS_SQL,
        "podium_flag": PODIUM_FLAG_SQL,
        "position_delta": POSITION_DELTA_SQL,
        "select_by_type": SELECT_BY_TYPE_SQL,
        "split_features_label": SPLIT_FEATURES_LABEL_SQL,
        "sort_by_metric": SORT_BY_METRIC_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
    }
