"""Declared schemas of the cohort and experiment tables, and how to read and write them.

Reading with a declared schema lets Spark prune columns and push filters into the
Parquet scan without inferring anything from the files; a missing file raises at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("koen", T.StringType()),
        T.StructField("alder_ved_diagnose", T.LongType()),
        T.StructField("diagnosedato", T.TimestampNTZType()),
        T.StructField("icd10_primaer", T.StringType()),
        T.StructField("progression_speed_latent", T.LongType()),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("dw_ek_kontakt", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("dato_ind", T.TimestampNTZType()),
        T.StructField("kontakttype", T.StringType()),
        T.StructField("p_diagnose", T.StringType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("contact_key", T.LongType()),
        T.StructField("change", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("dato_ind", T.TimestampNTZType()),
        T.StructField("kontakttype", T.StringType()),
        T.StructField("p_diagnose", T.StringType()),
    ]
)

LABS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("proevedato", T.TimestampNTZType()),
        T.StructField("analyse_kode", T.StringType()),
        T.StructField("analyse_navn", T.StringType()),
        T.StructField("resultat", T.DoubleType()),
        T.StructField("enhed", T.StringType()),
        T.StructField("modtaget", T.TimestampNTZType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("model_path", T.StringType()),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

# Declared schema of each table by name; the wide labelled table keeps its footer schema.
SCHEMAS: dict[str, T.StructType] = {
    "cancer_registry": SUBJECTS_SCHEMA,
    "patient_contacts": CONTACTS_SCHEMA,
    "contact_deliveries": DELIVERIES_SCHEMA,
    "lab_results": LABS_SCHEMA,
    "experiment_runs": RUNS_SCHEMA,
    "run_params": PARAMS_SCHEMA,
    "run_metrics": METRICS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files at ``paths`` and of all files below them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def partitions_for(spark: SparkSession, folder: str, name: str, part_bytes: int = 8 * 1024 * 1024) -> int:
    """How many partitions hold table ``name`` at ``part_bytes`` of its files each, so that none grows with the table."""
    total = list_files(spark, table_path(folder, name)).agg(F.sum("length")).first()[0] or 0
    return max(1, -(-total // part_bytes))


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table of ``folder``; with ``declared`` the schema above is imposed.

    A missing file raises ``AnalysisException`` before any work starts.
    """
    path = table_path(folder, name)
    schema = SCHEMAS.get(name) if declared else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared columns, whatever types it was stored with.

    A column stored with another type is read as text, so no value is lost before it is
    checked; a missing column is null.
    """
    stored = read_table(spark, folder, name, declared=False)
    found = {f.name: f.dataType for f in stored.schema.fields}
    columns = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            column = F.lit(None).cast(field.dataType)
        elif found[field.name] != field.dataType:
            column = F.col(field.name).cast("string")
        else:
            column = F.col(field.name)
        columns.append(column.alias(field.name))
    return stored.select(*columns)


def read_cohort(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The subjects, contacts and lab results tables of ``folder``."""
    return (
        read_table(spark, folder, "cancer_registry"),
        read_table(spark, folder, "patient_contacts"),
        read_table(spark, folder, "lab_results"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier version, without an index."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``; existing files are not touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
