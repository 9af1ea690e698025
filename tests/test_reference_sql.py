"""Each job over a folder of tables agrees with its reference SQL (run in DuckDB on the same tables)."""

import pytest

from courtline.plans import  store_reports

from tests.helpers import data_dir


def test_downgrade_refuses_not_null_columns_over_rows(spark, scratch_dir):
    from courtline.operators.evolve import add_columns
    from courtline.sources.tables import table_path

    source = table_path(data_dir("sf0.001"), "match_store")
    with pytest.raises(ValueError, match="NOT NULL"):
        add_columns(spark, source, f"{scratch_dir}/refused", store_reports.PLAYER_PAIR_COLUMNS)
    assert spark.read.parquet(source).count() > 0
    from courtline.sources.store import path_exists
    assert not path_exists(spark, f"{scratch_dir}/refused")


def test_checks_find_planted_violations(spark):
    from courtline.operators.constraints import check_constraints

    # Made-up stored rows with a null name, a repeated id and a repeated (name, ioc).
    df = spark.createDataFrame(
        [(1, "Ann", "FRA"), (1, "Bea", "ESP"), (2, None, "ITA"), (3, "Cid", None), (4, "Cid", None),
         (5, "Dan", "GER"), (6, "Dan", "GER")], "id long, name string, ioc string")
    got = sorted(tuple(r) for r in check_constraints(df, "p", ["id", "name"], [["id"], ["name", "ioc"]]).collect())
    assert got == [("p", "not_null:name", None, 1), ("p", "unique:id", "1", 2), ("p", "unique:name,ioc", "Dan|GER", 2)]
