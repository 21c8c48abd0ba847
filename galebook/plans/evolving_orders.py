"""An order table with schema evolution: each new field in the exchange's documents becomes a column."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.values import digest, quoted
from galebook.operators.batches import BACKLOG_BATCHES, split_by_arrival_time
from galebook.operators.latest import deduplicate_by_id
from galebook.plans.ingest import extract_order_rows, order_texts, parse_json_documents
from galebook.schemas import DOUBLE, ORDER_FIELDS, RAW_ORDER_TYPES, TEXT
from galebook.sinks.merging import append_and_read_groups, upsert
from galebook.sinks.table import Table, by_id_range
from galebook.sources.datasets import read_dataset
from galebook.sources.landing import (
    JSON_MEMBERS_TYPE,
    infer_json_member_types,
    parse_json_records,
)
from galebook.sources.order_fields import (
    resolve_column_names,
    collect_extra_field_names,
)
from galebook.workspace import checkpoint, output_folder

OCCURRENCE_KEY = ("file_id", "record_no")

_BASE_COLUMNS = (*OCCURRENCE_KEY, "occurrence_count", *ORDER_FIELDS)


class EvolvingOrders:
    """Deduplicated order records. Each extra field is a variant column with its original name in the metadata."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.orders = Table(
            spark, f"{base_dir}/evolving_orders", ["digest"], by_id_range("record_id")
        )
        self.occurrences = Table(
            spark,
            f"{base_dir}/order_occurrences",
            OCCURRENCE_KEY,
            by_id_range("record_id"),
        )
        self.malformed = Table(
            spark,
            f"{base_dir}/malformed_order_files",
            ["file_id"],
            by_id_range("file_id"),
        )

    def merge(self, files_df: DataFrame) -> None:
        """Upsert the records from a batch of landed files. New columns read as null in untouched partitions."""
        documents_df = checkpoint(parse_json_documents(files_df, _parse_full_records))
        upsert(
            self.malformed,
            documents_df.filter("NOT well_formed").select(*files_df.columns),
        )
        record_digest = digest(
            RAW_ORDER_TYPES | {"ExecutedVolume": DOUBLE, "further": TEXT}
        )
        records_df = checkpoint(
            extract_order_rows(documents_df).withColumn("digest", record_digest)
        )

        occurrences_df = append_and_read_groups(
            self.occurrences,
            records_df.select(*OCCURRENCE_KEY, "record_id", "digest"),
            ["digest"],
        )
        counts_df = occurrences_df.groupBy("digest").agg(
            F.min(F.struct(*OCCURRENCE_KEY)).alias("first"),
            F.count("*").alias("occurrence_count"),
        )
        extra_cols = (
            F.parse_json(F.col("further")[field_name]).alias(
                col_name, metadata={"field": field_name}
            )
            for field_name, col_name in self._columns_with(
                collect_extra_field_names(records_df)
            ).items()
        )
        deduped_df = deduplicate_by_id(records_df.drop(*OCCURRENCE_KEY), "digest").join(
            counts_df, "digest"
        )
        upsert(
            self.orders,
            deduped_df.select(
                "digest", "first.*", "occurrence_count", *ORDER_FIELDS, *extra_cols
            ),
        )

    def read(self) -> DataFrame:
        """Read the records, combining each record's extra fields back into a single JSON object."""
        members = (
            F.concat(F.lit(f"{json.dumps(field_name)}:"), F.to_json(quoted(col_name)))
            for field_name, col_name in sorted(self._columns_with([]).items())
        )
        non_null_members = F.array_compact(F.array(*members).cast("array<string>"))
        return self.orders.read().select(
            *_BASE_COLUMNS,
            F.size(non_null_members).alias("further_count"),
            F.concat(F.lit("{"), F.array_join(non_null_members, ","), F.lit("}")).alias(
                "further_fields"
            ),
        )

    def _columns_with(self, field_names: list[str]) -> dict[str, str]:
        """Map each stored extra field to its column name, and assign column names to any new ``field_names``."""
        schema = self.orders.schema() if self.orders.exists() else []
        existing_cols = {
            column.metadata["field"]: column.name
            for column in schema
            if "field" in column.metadata
        }
        new_fields = [name for name in field_names if name not in existing_cols]
        return existing_cols | resolve_column_names(
            new_fields,
            taken=[
                *_BASE_COLUMNS,
                "digest",
                "_range",
                "_write",
                *existing_cols.values(),
            ],
        )


def _parse_full_records(body: Column) -> Column:
    """Parse each record into its order fields and a ``further`` map of extra fields."""

    def build_record(record: Column, extras: Column) -> Column:
        return F.struct(
            *(record[name].alias(name) for name in ORDER_FIELDS),
            extras.alias("further"),
        )

    extra_fields = F.zip_with(
        parse_json_records(body, JSON_MEMBERS_TYPE),
        infer_json_member_types(body),
        _extract_extra_fields,
    )
    return F.zip_with(order_texts(body), extra_fields, build_record)


def _extract_extra_fields(members: Column, types: Column) -> Column:
    """Return a name-to-JSON map of the non-null members that are not in ``ORDER_FIELDS``, sorted by name."""
    names = F.map_keys(members)
    extra_names = F.sort_array(F.array_except(names, F.lit(list(ORDER_FIELDS))))
    non_null_names = F.filter(extra_names, lambda name: members[name].isNotNull())

    def get_json_value(name: Column) -> Column:
        return _to_canonical_json(
            members[name], types[F.array_position(names, name) - 1]["json_type"]
        )

    return F.coalesce(
        F.map_from_arrays(non_null_names, F.transform(non_null_names, get_json_value)),
        F.create_map().cast(JSON_MEMBERS_TYPE),
    )


def _to_canonical_json(text: Column, json_type: Column) -> Column:
    """Return canonical JSON with sorted keys and plain number notation. Values with duplicate keys remain strings."""
    number = text.try_cast("double")
    is_scientific_integer = (
        (json_type == "number") & text.contains("E") & (number == F.rint(number))
    )
    normalised_text = F.coalesce(
        F.when(is_scientific_integer, text.try_cast("decimal(38, 0)").cast("string")),
        text,
    )
    return F.to_json(
        F.coalesce(
            F.when(json_type != "string", F.try_parse_json(normalised_text)),
            text.cast("variant"),
        )
    )


def evolve_order_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Load the distinct landed order records into ``evolving_orders``, with a column for every field seen so far.

    Records are deduplicated on all fields, so new fields are preserved and records that differ in them stay
    distinct. Each row stores its first occurrence and its total occurrence count. Files are merged in
    ``batches`` by arrival time, and malformed files are quarantined in ``malformed_order_files``.
    """
    orders = EvolvingOrders(spark, output_folder(spark, out_dir))
    for files_df in split_by_arrival_time(
        read_dataset(spark, data_dir, "landing_files"), "received_at", batches
    ):
        orders.merge(files_df)
    return orders.read()
