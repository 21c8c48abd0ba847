"""Validate and ingest raw files from the landing zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.parsing import decimal_number
from galebook.functions.values import pushdown_barrier
from galebook.operators.joins import join_lookup
from galebook.schemas import DATASETS, ORDER_FIELDS, RAW_ORDER_TYPES, TEXT, build_schema
from galebook.sinks.targets import store
from galebook.sources.datasets import read_dataset
from galebook.sources.landing import (
    parse_csv_fields,
    split_csv_records,
    is_json_object,
    infer_json_member_types,
    count_json_records,
    parse_json_records,
)
from galebook.workspace import checkpoint, output_folder


def parse_forecast_rows(files: DataFrame) -> DataFrame:
    """Parse each CSV file into the twelve feed columns, skipping the header."""
    exploded_records = F.posexplode(split_csv_records(F.col("body"))).alias(
        "record_no", "record"
    )
    records = (
        files.filter("file_format = 'csv'")
        .select("file_id", exploded_records)
        .filter("record_no > 0")
    )
    return records.select(
        "file_id",
        F.inline(F.array(parse_csv_fields(F.col("record"), DATASETS["forecast_raw"]))),
    )


def order_texts(body: Column) -> Column:
    """Parse a well-formed JSON document into records with the 24 order fields as strings."""
    return parse_json_records(body, build_schema(dict.fromkeys(ORDER_FIELDS, TEXT)))


def parse_json_documents(
    files: DataFrame, parse_records: Callable[[Column], Column] = order_texts
) -> DataFrame:
    """Parse ``well_formed`` JSON files into ``records``, keeping ``body`` only for malformed files."""
    body = F.col("body")
    is_well_formed = F.col("well_formed")
    columns = {
        "records": F.when(is_well_formed, parse_records(body)),
        "body": F.when(~is_well_formed, body),
    }
    return _validate_json_documents(files).withColumns(columns)


def extract_order_rows(documents: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Explode the output of :func:`parse_json_documents` into rows, numbered from 1 within each file.

    Fields are cast from strings individually, so a type mismatch nulls only that field.
    """
    records = documents.select(
        file_key, F.posexplode("records").alias("index", "record")
    )
    casts = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in RAW_ORDER_TYPES.items()
    }
    rows = records.selectExpr(file_key, "index + 1 AS record_no", "record.*")
    return rows.withColumns(
        casts | {"ExecutedVolume": decimal_number("ExecutedVolume")}
    )


def file_status() -> Column:
    """Return the first matching status: ``bad_format``, ``missing``, ``empty``, ``malformed`` or ``ok``."""
    body = F.col("body")
    return (
        F.when(F.expr("(file_format IN ('csv', 'json')) IS NOT TRUE"), "bad_format")
        .when(body.isNull(), "missing")
        .when(body == "", "empty")
        .when((F.col("file_format") == "json") & ~is_json_object(body), "malformed")
        .otherwise("ok")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Add ``status``, ``record_count`` and ``copy_of`` (a duplicate's original file ID), and drop ``body``."""
    body = F.col("body")
    is_json = F.col("file_format") == "json"
    count = F.when(is_json, count_json_records(body)).otherwise(
        F.array_size(split_csv_records(body)) - 1
    )
    is_valid = F.col("status") == "ok"
    audit_columns = {
        "record_count": F.greatest(count, F.lit(0)).cast("long"),
        "digest": F.unhex(F.sha2(body, 256)),
    }
    audited = files.withColumn("status", file_status()).withColumns(
        {k: F.when(is_valid, v) for k, v in audit_columns.items()}
    )
    audited = checkpoint(audited.drop("body"))

    originals = (
        audited.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("file_id").alias("first"), F.count("*").alias("n"))
    )
    joined = join_lookup(
        audited, originals.filter("n > 1").drop("n"), ["digest"], "left"
    )
    return joined.withColumn("copy_of", F.nullif("first", "file_id")).drop(
        "digest", "first"
    )


def profile_order_fields(files: DataFrame) -> DataFrame:
    """Compute occurrence counts and first and last seen times for each order field and JSON type."""
    members = F.explode(infer_json_member_types(F.col("body"))).alias("members")
    records = (
        _validate_json_documents(files)
        .filter("well_formed")
        .select("file_id", "received_at", members)
    )
    per_file = (
        records.select("file_id", "received_at", F.inline(F.array_distinct("members")))
        .groupBy("field_name", "json_type", "file_id", "received_at")
        .count()
    )
    return per_file.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("file_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.col("field_name").isin(*ORDER_FIELDS).alias("declared"),
    )


def ingest_forecast_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landing zone CSV files into ``raw_forecast``, with all fields as strings.

    Each row includes ``file_id`` so bad values can be traced to their source. Fields are mapped by
    position. Empty or missing fields become null, extra fields are ignored and duplicate rows are kept.
    """
    return store(
        parse_forecast_rows(read_dataset(spark, data_dir, "landing_files")),
        out_dir,
        "raw_forecast",
    )


def ingest_order_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landing zone JSON files into ``raw_orders``.

    Each row contains ``file_id``, ``record_no`` and the 24 order fields, with the volume parsed as a
    number. Malformed documents produce no rows and are quarantined in ``malformed_documents`` so they
    can be fetched again.
    """
    files = read_dataset(spark, data_dir, "landing_files")
    out_dir = output_folder(spark, out_dir)
    documents = checkpoint(parse_json_documents(files))
    store(
        documents.filter("NOT well_formed").select(*files.columns),
        out_dir,
        "malformed_documents",
    )
    return store(extract_order_rows(documents), out_dir, "raw_orders")


def audit_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a status to each landing file so that only valid files are loaded.

    The first matching status applies: ``bad_format``, ``missing``, ``empty``, ``malformed`` or ``ok``.
    Valid files get a ``record_count`` and, if they are duplicates, ``copy_of``: the lowest ``file_id``
    with the same body. Invalid files are written to ``quarantined_files``.
    """
    audit = audit_files(read_dataset(spark, data_dir, "landing_files"))
    store(
        audit.filter("status != 'ok'").drop("record_count", "copy_of"),
        out_dir,
        "quarantined_files",
    )
    return audit.select("file_id", "status", "record_count", "copy_of")


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by listing every field name and JSON type in the landing zone order records.

    Reading with a fixed schema hides new fields and type changes. Each row gives the pair's record and
    file counts, when it was first and last seen, and whether the field is ``declared`` in the schema.
    """
    return profile_order_fields(read_dataset(spark, data_dir, "landing_files"))


def _validate_json_documents(files: DataFrame) -> DataFrame:
    return files.filter("file_format = 'json'").withColumn(
        "well_formed", pushdown_barrier(is_json_object(F.col("body")))
    )
