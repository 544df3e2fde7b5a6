"""Jobs over counting results: SQL over the same tables, and rows made up for each rule."""

import datetime as dt
import os

import pytest
from paddock.operators.names import canonical_name
from paddock.plans import racing


def result(race, driver, position, day=1, **other):
    known = {"season": 2020, "round": race, "race_date": f"2020-01-{race:02}", "points": 0, "grid": 1, "status": "Finished", "team": "T"}
    row = {f.name: None for f in racing.schema(racing.RESULTS)} | known | other
    return row | {"race_id": race, "driver_name": driver, "position": position, "recorded_at": dt.datetime(2020, 2, day)}


def rows_of(spark, name, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in racing.schema(name)) for r in rows], racing.schema(name))


def test_names_agree_apart_from_case_spaces_and_composition():
    assert canonical_name("  José  LÓPEZ\tJr. ", (" jr.",)) == canonical_name("José López", (" jr.",))
    assert canonical_name("Jose Lopez") != canonical_name("José López")
    assert canonical_name("Lopez Jr.") != canonical_name("Lopez")
