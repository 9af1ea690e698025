from pyspark.sql import functions as F

from courtline.operators import distinct_first, first_per_key, new_keys_only, union_by_name


def test_distinct_first_treats_nulls_as_equal_and_keeps_the_smallest_order(spark):
    df = spark.createDataFrame(
        [("a", None, 5), ("a", None, 2), ("a", "x", 9), (None, None, 7), (None, None, 3)], "k string, v string, o long")
    got = {tuple(r) for r in distinct_first(df, ["k", "v"], "o").collect()}
    assert got == {("a", None, 2), ("a", "x", 9), (None, None, 3)}


def test_first_per_key_takes_the_whole_first_row(spark):
    df = spark.createDataFrame(
        [("k1", 3, "late", 1), ("k1", 1, "early", None), ("k2", 2, None, 4)], "k string, o long, a string, b long")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], "o").collect())
    assert got == [("k1", 1, "early", None), ("k2", 2, None, 4)]


def test_new_keys_only_ignores_stored_keys_with_a_null_part(spark):
    batch = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "n string, i string")
    stored = spark.createDataFrame([("a", "x"), ("b", None)], "n string, i string")
    assert sorted(tuple(r) for r in new_keys_only(batch, stored, ("n", "i")).collect()) == [("b", "y"), ("c", "z")]


def test_union_by_name_aligns_columns_and_fills_nulls(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([("y", 2)], "b string, id long")
    got = sorted(tuple(r) for r in union_by_name([a, b]).select("id", "a", "b").collect())
    assert got == [(1, "x", None), (2, None, "y")]


def test_materialize_reads_its_input_once(spark):
    from courtline.session import materialize

    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            reads.add(len(b))
            yield b

    frame = materialize(spark.range(60).mapInPandas(counted, "id long"))
    assert frame.count() == 60 and reads.value == 60


def test_distinct_first_on_a_struct_order_equals_one_struct_minimum(spark):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("k", T.StringType()),
        T.StructField("o", T.StructType([T.StructField("unit", T.IntegerType()),
                                         T.StructField("file", T.StringType()),
                                         T.StructField("line", T.LongType())])),
    ])
    rows = [("a", (2, "f1", 1)), ("a", (1, "f2", 9)), ("a", (1, "f2", 3)), ("a", (1, "f3", 1)),
            ("b", (1, None, 4)), ("b", (1, None, 2)), ("b", (1, "f1", 1)),
            (None, (3, "f1", None)), (None, (3, "f1", 7)), ("c", (1, "f1", 5))]
    df = spark.createDataFrame(rows, schema)
    got = {r["k"]: tuple(r["o"]) for r in distinct_first(df, ["k"], "o").collect()}
    one_min = {r["k"]: tuple(r["o"]) for r in df.groupBy("k").agg(F.min("o").alias("o")).collect()}
    assert got == one_min == {"a": (1, "f2", 3), "b": (1, None, 2), None: (3, "f1", None), "c": (1, "f1", 5)}
