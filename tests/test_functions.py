import datetime

from pyspark.sql import functions as F

from viewlog import functions as V
from viewlog.operators.logs import log_ranges, number_series_viewings


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first()["x"]


def test_yes_flag_is_three_valued(spark):
    df = spark.createDataFrame([("Yes",), (None,), ("No",), ("yes",), (" Yes",)], "c string")
    assert [r.x for r in df.select(V.yes_flag("c").alias("x")).collect()] == [True, False, None, None, None]


def test_strict_and_lenient_int(spark):
    vals = ["12", "-3", "+4", "45.5", "90 min", "\\N", "", "2.9", "-2.9"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    rows = df.select(V.strict_int("c").alias("s"), V.lenient_int("c").alias("l")).collect()
    assert [r.s for r in rows] == [12, -3, 4, None, None, None, None, None, None]
    assert [r.l for r in rows] == [12, -3, 4, 45, None, None, None, 2, -2]


def test_null_tokens_and_trim(spark):
    df = spark.createDataFrame([("NA",), (" ",), ("\\N",), ("  x ",), ("",)], "c string")
    rows = df.select(V.null_if_token("c").alias("t"), V.trimmed_field("c").alias("p")).collect()
    assert [r.t for r in rows] == [None, None, None, "  x ", None]
    assert [r.p for r in rows] == [None, None, "\\N", "x", None]


def test_round_half_even_and_spread_date(spark):
    start = datetime.date(2020, 1, 1)
    df = spark.createDataFrame(
        [(start, 1, 10, 5), (start, 5, 10, 5), (start, 2, 5, 5), (start, 4, 5, 5), (start, 1, 3, 1),
         (start, 0, 4, 3), (start, 2, None, 3)],
        "s date, step int, days int, n int")
    out = df.select(V.spread_date(F.col("s"), F.col("step"), F.col("days"), F.col("n")).alias("d")).collect()
    # (2-1)*5/4 = 1.25 -> 1; (4-1)*5/4 = 3.75 -> 4; a single item gives no date; step 0 goes back.
    assert [r.d for r in out] == [start, datetime.date(2020, 1, 11), datetime.date(2020, 1, 2),
                                  datetime.date(2020, 1, 5), None, datetime.date(2019, 12, 30), None]
    ties = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double")
    assert [r.x for r in ties.select(V.round_half_even(F.col("x")).alias("x")).collect()] == [2, 4, 0]


def test_interpolate_year(spark):
    df = spark.createDataFrame(
        [(2000, 2000, 3, 5), (2000, None, 1, 1), (2000, 2010, 3, 5), (2000, None, 2, 3), (None, 2010, 2, 3),
         (2000, 2001, 2, None)],
        "s int, e int, part int, parts int")
    out = df.select(V.interpolate_year(F.col("s"), F.col("e"), F.col("part"), F.col("parts"),
                                       F.lit(2024)).alias("y")).collect()
    assert [r.y for r in out] == [2000, 2000, 2005, 2012, None, None]


def test_per_item_runtime(spark):
    df = spark.createDataFrame(
        [("tt1", "tvMiniSeries", 300, 4), ("tt0397150", "tvMiniSeries", 300, 4), ("tt2", "tvSeries", 30, 4),
         ("tt3", None, 30, 4), ("tt4", "tvMiniSeries", 10, 4), ("tt5", "tvMiniSeries", 300, None)],
        "id string, t string, r int, n int")
    out = df.select(V.per_item_runtime(F.col("id"), F.col("t"), F.col("r"), F.col("n")).alias("x")).collect()
    assert [r.x for r in out] == [75, 300, 30, 30, 2, None]


def test_split_list_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a,b,",), ("a,,b",), (None,), ("\\N",), ("a,b,,",)], "c string")
    out = [r.x for r in df.select(V.split_list("c").alias("x")).collect()]
    assert out == [["a", "b"], ["a", "", "b"], None, ["\\N"], ["a", "b", ""]]


def test_strict_max_sees_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, v int")
    out = dict(df.groupBy("k").agg(V.strict_max("v").alias("m")).collect())
    assert out == {"a": None, "b": 3}


def test_utc_date_ignores_session_zone(spark):
    ts = datetime.datetime(2020, 5, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(V.utc_date("t").alias("d")).first()["d"] == datetime.date(2020, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dense_numbering_across_many_ranges(spark):

    seqs = [5, 6, 7, 20, 21, 100, 101, 102, 103, 104, 400]
    df = spark.createDataFrame([(s,) for s in seqs], "log_seq bigint")
    out = {r.log_seq: r.watched_season_id for r in number_series_viewings(df, range_rows=3).collect()}
    assert out == {s: i + 1 for i, s in enumerate(seqs)}


def test_spread_date_with_large_numbers_does_not_overflow(spark):
    df = spark.createDataFrame([(datetime.date(2020, 1, 1), 2_000_000, 3000, 4_000_001)],
                               "s date, step int, days int, n int")
    out = df.select(V.spread_date(F.col("s"), F.col("step"), F.col("days"), F.col("n")).alias("d")).first()["d"]
    assert out == datetime.date(2020, 1, 1) + datetime.timedelta(days=1500)


def test_ranges_of_the_log_hold_equal_numbers_of_rows(spark):
    # Made-up positions: half of them a million apart, half side by side.
    df = spark.range(5000).select(F.when(F.col("id") < 2500, F.col("id") * 1_000_000).otherwise(F.col("id") + 10**12).alias("log_seq"))
    sizes = [r["count"] for r in log_ranges(df, 500).groupBy("range_id").count().collect()]
    assert 8 <= len(sizes) <= 11 and max(sizes) <= 1000
    numbered = number_series_viewings(df, range_rows=500).orderBy("log_seq").collect()
    assert [r.watched_season_id for r in numbered] == list(range(1, 5001))
    assert number_series_viewings(df.where("log_seq < 0")).count() == 0
