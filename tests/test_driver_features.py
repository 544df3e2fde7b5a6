"""Driver features on hand-written results: repeated and amended rows, a lone driver, entries without a position."""

import datetime as dt

import pytest

from paddock.operators import features
from paddock.operators.ranking import global_row_number

COLUMNS = (
    "race_id long, race_date string, driver_name string, team string, grid long, qualifying_position long, position long,"
    " gap_to_pole double, points long, is_podium int, status string, recorded_at timestamp"
)


def entry(race, driver, team, q, position, status="Finished", hour=1):
    return (race, f"2020-01-{race:02d}", driver, team, q, q, position, 0.5, 10, 0, status, dt.datetime(2020, 1, race, hour))


@pytest.fixture(scope="module")
def results(spark):
    rows = [entry(1, "ann", "red", 1, 4), entry(1, "ann", "red", 1, 4), entry(1, "ann", "red", 1, 2, hour=9)]  # amended later
    rows += [entry(1, "bob", "red", 4, 3), entry(1, "cy", "blue", 2, 1), entry(1, "cy", "blue", 2, 1)]
    rows += [entry(1, "di", None, 3, None, "Did not start"), *[entry(r, "ann", "red", 1, r) for r in range(2, 8)]]
    return spark.createDataFrame(rows, COLUMNS)


def test_team_mate_gap_counts_each_driver_once(results):
    got = {r.driver_name: r for r in features.qualifying_deltas(results.where("race_id = 1")).collect()}
    assert len(got) == 4 and got["ann"].position == 2
    assert (got["ann"].teammate_qualifying_gap, got["bob"].teammate_qualifying_gap) == (-3.0, 3.0)
    assert got["cy"].teammate_qualifying_gap is None and got["di"].teammate_qualifying_gap is None


def test_rolling_form_covers_five_races_not_five_rows(results):
    form = {r.race_id: r for r in features.rolling_form(results).where("driver_name = 'ann'").collect()}
    assert len(form) == 7 and form[5].form_entries == 5 and form[5].form_avg_finish == (2 + 2 + 3 + 4 + 5) / 5


def test_ranking_keeps_both_instants_of_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [1604208600_000000, 1604212200_000000]  # 01:30 before and after clocks went back
        df = spark.createDataFrame([(m,) for m in micros], "m long").selectExpr("timestamp_micros(m) AS t", "m")
        rows = global_row_number(df, ["m"], "n").selectExpr("n", "unix_micros(t) AS t").orderBy("n").collect()
        assert [tuple(r) for r in rows] == [(1, micros[0]), (2, micros[1])]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
