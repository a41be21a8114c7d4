"""Lines move once to be compared, before any task holds them."""

from __future__ import annotations
from aerolith.operators.cleaning import dedup_full_row
from aerolith.operators.rotations import operated_legs, rotation_gaps
from aerolith.sources.tables import raw_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_move_before_they_are_compared(spark):
    lines = spark.createDataFrame([("a", None), ("a", None), ("a", ""), ("A", "")], "src_file string, Year string")
    distinct = dedup_full_row(lines)
    steps = plan(distinct)
    assert steps.count("Exchange") == 1 and steps.rindex("HashAggregate") < steps.index("Exchange")
    assert sorted(distinct.collect(), key=str) == sorted([("A", ""), ("a", ""), ("a", None)], key=str)


def test_legs_move_once_by_aircraft_and_day(spark, small_dir):
    steps = plan(rotation_gaps(operated_legs(raw_lines(spark, small_dir)))).splitlines()
    moves = [step for step in steps if "Exchange hashpartitioning(tail" in step]
    assert moves and not any("CRSDepTime" in step for step in moves)
