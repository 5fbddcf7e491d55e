"""Dense numbering of keys without a single-partition window."""

from pyspark.sql import functions as F

from ledgerlens.functions.numbering import number_keys, range_bounds


def test_numbers_are_dense_and_ordered(spark):
    keys = spark.range(0, 5000).select(F.concat(F.lit("id_"), F.sha1(F.col("id").cast("string"))).alias("k"))
    keys = keys.unionByName(spark.createDataFrame([(None,)], "k string")).repartition(13)
    numbered = number_keys(keys, "k", "n").collect()
    got = sorted((r.n, r.k) for r in numbered)
    expected = sorted(r.k for r in keys.where(F.col("k").isNotNull()).collect())
    assert [n for n, _ in got] == list(range(1, 5001))
    assert [k for _, k in got] == expected


def test_single_key(spark):
    keys = spark.createDataFrame([("only",)], "k string")
    assert [tuple(r) for r in number_keys(keys, "k", "n").collect()] == [("only", 1)]


def test_no_keys(spark):
    assert number_keys(spark.createDataFrame([(None,)], "k string"), "k", "n").count() == 0


def test_keys_with_a_common_start_are_spread_evenly(spark):
    keys = spark.range(0, 1_000_000).select(F.format_string("merchant_of_the_same_group_%07d", "id").alias("k"))
    numbered = number_keys(keys, "k", "n")
    assert numbered.where(F.col("n") != F.substring("k", -7, 7).cast("long") + 1).count() == 0
    starts = [0, *(int(bound[-7:]) for bound in range_bounds(keys, "k", 200)), 1_000_000]
    assert len(starts) == 201 and max(b - a for a, b in zip(starts, starts[1:])) < 3 * 5_000


def test_numbers_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(0, 300_000).select(F.concat(F.lit("id_"), F.md5(F.col("id").cast("string"))).alias("k"))
        found = number_keys(keys, "k", "n").agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
        assert tuple(found) == (1, 300_000, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
