"""Comparison of two versions of a table."""

from viewlog.operators import changes


def test_changes_by_key_and_column(spark):
    # Made-up rows: equal, changed, removed and added ones, a NULL that becomes text, copies, and a key with several rows.
    schema = "id string, part string, b string, a string"
    before = [("1", "x", "same", None), ("2", "x", "old", "k"), ("3", "x", "gone", ""), ("4", "x", None, ""), ("5", "x", "c", "c"),
              ("6", "x", "p", "q"), ("6", "x", "r", "s"), ("7", None, "n", "n")]
    after = [("1", "x", "same", None), ("2", "x", "new", "k"), ("2", "y", "new", "k"), ("4", "x", "", None), ("5", "x", "c", "c"),
             ("5", "x", "c", "c"), ("6", "x", "r", "s"), ("6", "x", "p", "q"), ("7", None, "n", "m")]
    found = changes.table_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["id", "part"])
    assert sorted(tuple(r) for r in found.where("part IS NOT NULL").collect()) == [
        ("2", "x", "changed", ["b"]), ("2", "y", "added", []), ("3", "x", "removed", []), ("4", "x", "changed", ["a", "b"])]
    assert [tuple(r) for r in found.where("part IS NULL").collect()] == [("7", None, "changed", ["a"])]


def test_versions_are_shuffled_once(spark):
    rows = spark.createDataFrame([("1", "a")], "id string, name string")
    plan = changes.table_changes(rows, rows, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
