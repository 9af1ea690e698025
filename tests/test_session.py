import os

import pytest

from courtline.session import (AQE_EMPTY_RELATION_RULE, AQE_EXCLUDED_RULES, conf_bytes, keep_empty_branches,
                               staged_table)


def test_conf_bytes_reads_size_settings(spark):
    spark.conf.set("courtline.test.size", "128m")
    assert conf_bytes(spark, "courtline.test.size", "1b") == 128 << 20
    spark.conf.set("courtline.test.size", "134217728b")
    assert conf_bytes(spark, "courtline.test.size", "1b") == 134217728
    assert conf_bytes(spark, "courtline.test.unset", "2k") == 2048
    spark.conf.set("courtline.test.size", "lots")
    with pytest.raises(ValueError):
        conf_bytes(spark, "courtline.test.size", "1b")


def test_keep_empty_branches_restores_the_setting(spark):
    spark.conf.unset(AQE_EXCLUDED_RULES)
    with keep_empty_branches(spark):
        assert spark.conf.get(AQE_EXCLUDED_RULES) == AQE_EMPTY_RELATION_RULE
    assert spark.conf.get(AQE_EXCLUDED_RULES, None) is None
    spark.conf.set(AQE_EXCLUDED_RULES, "some.Rule")
    try:
        with keep_empty_branches(spark):
            assert spark.conf.get(AQE_EXCLUDED_RULES).split(",") == ["some.Rule", AQE_EMPTY_RELATION_RULE]
        assert spark.conf.get(AQE_EXCLUDED_RULES) == "some.Rule"
    finally:
        spark.conf.unset(AQE_EXCLUDED_RULES)


def test_staged_table_is_read_back_and_removed(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    with staged_table(df, "test-stage") as staged:
        paths = staged.inputFiles()
        assert sorted(tuple(r) for r in staged.collect()) == [(i, 2 * i) for i in range(10)]
    assert paths and not any(os.path.exists(p.removeprefix("file:")) for p in paths)
