"""Jobs: each binds operators to the tables of one folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
(``cancer_registry``, ``patient_contacts``, ``lab_results``, ``tumour_samples``,
``experiment_runs``, ``run_params``, ``run_metrics``). Jobs that write tables, models
or checkpoints do so below ``spark.checkpoint.dir`` and return what they wrote.
"""
