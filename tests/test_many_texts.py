"""Steps that compare texts spread them over more tasks as tables grow."""

from pyspark.sql import functions as F

from staylens.operators import dedup, quality


def _texts(spark, n=3000):
    """Made-up rows: ``n`` different ones, each twice, and one that fills a third of the table."""
    one = spark.range(n).select("id", F.concat(F.lit("text "), "id").alias("comments"))
    same = spark.range(n).select(F.lit(-1).cast("long").alias("id"), F.lit(None).cast("string").alias("comments"))
    return one.union(one).union(same).repartition(3)


def test_copies_of_texts_are_dropped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_ROWS_A_TASK", 300)
    found = dedup.drop_exact_copies_of_texts(_texts(spark), ["id", "comments"])
    assert sorted(tuple(r) for r in found.collect()) == [(-1, None), *((i, f"text {i}") for i in range(3000))]
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300


def test_distinct_values_are_counted_in_tasks_that_grow_with_the_table(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "_CELLS_A_TASK", 1000)
    profile = quality.profile_columns(_texts(spark), "reviews")
    assert [(r.column_name, r.null_pct, r.n_distinct) for r in profile.orderBy("column_position").collect()] == [
        ("id", 0.0, 3001), ("comments", 33.3, 3000)]
    profile.explain()
    assert "hashpartitioning(pos" in (plan := capsys.readouterr().out) and ", 19), REPARTITION_BY_NUM" in plan
