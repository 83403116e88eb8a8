"""Scale helpers against their plain equivalents on small inputs built here, including a
subject that holds most rows, NULL keys and NULL groups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.operators.joins import hot_keys, join_distinct, join_to_subjects
from cohortlab.operators.ranking import bucketed_rank


def _rows(spark):
    # Made-up rows for the test: one subject holds most of them.
    rows = [("hot", i) for i in range(300)] + [(f"c{i % 17}", i) for i in range(100)] + [(None, 1), ("orphan", 2)]
    return spark.createDataFrame(rows, "patient_id string, v long")


def test_hot_keys_finds_the_large_subject(spark):
    assert hot_keys(_rows(spark), "patient_id") == ["hot"]


def test_skew_safe_join_equals_plain_join(spark):
    rows = _rows(spark)
    subjects = spark.createDataFrame([("hot", "a"), *[(f"c{i}", "b") for i in range(17)]], "patient_id string, s string")
    for how in ("inner", "left"):
        got = join_to_subjects(rows, subjects, "patient_id", how)
        want = rows.join(subjects, "patient_id", how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_distinct_rows_of_subjects_are_shuffled_once(spark, capsys):
    subjects = spark.createDataFrame([("hot", "a"), *[(f"c{i}", "b") for i in range(17)]], "patient_id string, s string")
    rows = _rows(spark).unionAll(_rows(spark)).withColumn("w", F.col("v") % 3)
    got = join_distinct(rows, subjects.hint("merge"), ["patient_id", "w"], 20)
    want = rows.distinct().select("patient_id", "w").join(subjects, "patient_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(patient_id") == 3 and plan.count("REPARTITION_BY_NUM") == 2


def test_bucketed_rank_equals_row_number(spark):
    rows = [(g, float(v)) for g in ("a", "b", None) for v in range(60)] + [("a", 5.0), ("a", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("b", F.floor(F.col("v") / 7).cast("int"))
    got = bucketed_rank(df, ["g"], ["v"], "b").select("g", "v", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v"))).select("g", "v", "rank")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
