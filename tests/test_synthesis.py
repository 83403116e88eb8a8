"""Synthetic cohort: valid, linked, independent of partitioning and close to its source."""

from pyspark.sql import functions as F

from cohortlab.operators import synthesis as gen
from cohortlab.plans.synthesis import synthesize_cohort


def test_cohort_is_linked_and_keeps_the_distribution(spark, sf001, tmp_path):
    counts = {(r["table_name"], r["rule"]): r["violations"] for r in synthesize_cohort(spark, sf001, str(tmp_path)).collect()}
    read = lambda folder, name: spark.read.parquet(f"{folder}/{name}.parquet")
    source = gen.clean(read(sf001, "cancer_registry"), "cancer_registry")
    subjects = read(tmp_path, "cancer_registry")
    assert counts[("cancer_registry", "rows")] == source.select("patient_id").distinct().count()
    assert subjects.select("patient_id").distinct().count() == subjects.count()
    assert subjects.join(source, "patient_id").count() == 0
    for name in ("patient_contacts", "lab_results"):
        assert 0 < counts[(name, "rows")]
        assert read(tmp_path, name).join(subjects, "patient_id", "left_anti").count() == 0
    mean = lambda df: df.where("analyse_kode = 'NPU02636' and resultat < 99999").agg(F.avg("resultat")).first()[0]
    known = gen.clean(read(sf001, "lab_results"), "lab_results").join(source, "patient_id", "left_semi")
    assert abs(mean(read(tmp_path, "lab_results")) / mean(known) - 1) < 0.02


def test_partitioning_does_not_change_the_subjects(spark, sf001):
    registry = spark.read.parquet(f"{sf001}/cancer_registry.parquet")
    a, b = (gen.draw_subjects(registry.repartition(n), 1) for n in (1, 7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_cohort_of_a_chosen_size(spark, sf001, tmp_path):
    donors = gen.clean(spark.read.parquet(f"{sf001}/cancer_registry.parquet"), "cancer_registry").select("patient_id").distinct().count()
    wanted = 2 * donors + 7  # more than there are patients to follow
    counts = {(r["table_name"], r["rule"]): r["violations"] for r in synthesize_cohort(spark, sf001, str(tmp_path), wanted, 3).collect()}
    assert counts[("cancer_registry", "rows")] == wanted
    subjects = spark.read.parquet(f"{tmp_path}/cancer_registry.parquet")
    assert subjects.select("patient_id").distinct().count() == wanted and "donor" not in subjects.columns
    assert sorted(p.name for p in tmp_path.iterdir()) == ["cancer_registry.parquet", "lab_results.parquet", "patient_contacts.parquet"]
    registry = spark.read.parquet(f"{sf001}/cancer_registry.parquet")
    followed = gen.draw_subjects(registry, 3, wanted).select("donor").distinct().count()
    assert 0.75 * donors < followed < donors  # drawn with replacement


def test_drawing_takes_as_many_partitions_as_asked_for(spark, sf001, capsys):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    subjects = gen.draw_subjects(read("cancer_registry"), 1)
    for drawn in (gen.draw_contacts(read("patient_contacts"), subjects, 31), gen.draw_results(read("lab_results"), subjects, 1, 31)):
        capsys.readouterr()
        drawn.explain()
        assert ", 31), REPARTITION_BY_NUM" in capsys.readouterr().out
