"""Reports over raw rows shuffle little and hold no more than a shuffle partition in a task."""

import pytest

from courtline.plans import raw_reports, repairs, strength_reports
from courtline.sources.raw import chosen_tours
from courtline.sources.tables import read_table

from tests.builders import golden_rows
from tests.helpers import physical_plan


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    folder = f"{scratch_dir}/task-memory"
    golden_rows(spark).write.parquet(f"{folder}/match_rows.parquet")
    return folder


@pytest.mark.parametrize("report", [
    raw_reports.player_appearances,
    strength_reports.serve_return_profile,
    lambda spark, tables: repairs.latest_attributes(chosen_tours(read_table(spark, tables, "match_rows"))),
], ids=["appearances", "serve and return", "latest attributes"])
def test_rows_are_spread_before_they_are_sorted_or_grouped(spark, tables, report):
    plan = physical_plan(report(spark, tables))
    lowest = plan[plan.rindex("Exchange"):]
    assert "REPARTITION_BY_COL" in lowest and "Aggregate" not in lowest and "Sort" not in lowest


def test_copies_are_sought_without_shuffling_the_fields(spark, tables, monkeypatch):
    plans = []
    monkeypatch.setattr(raw_reports, "staged", lambda df, label: plans.append(physical_plan(df)) or df)
    raw_reports.cross_file_copies(spark, tables).collect()
    join = next(line for line in plans[0].splitlines() if "Join" in line)
    above = plans[0].split(join)[0]
    assert "winner_name" not in above and "sha2" not in above
