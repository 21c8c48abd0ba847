"""Readers for the batch job's raw inputs. Each file is either read in full or rejected."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.filesystem import FileSystem
from galebook.functions.values import quoted
from galebook.operators.conform import empty_dataframe
from galebook.schemas import (
    FEED_COLUMNS,
    INITIAL,
    LATEST,
    ORDER_FIELDS,
    OUTTURN,
    SLOT,
    TEXT,
    build_schema,
)
from galebook.sources.landing import CSV_DIALECT, JSON_MEMBERS_TYPE, parse_json_objects
from galebook.sources.order_fields import (
    split_known_and_extra_fields,
    expand_extra_fields,
)
from galebook.workspace import checkpoint

log = logging.getLogger(__name__)

FORMATS = ("csv", "json")
MAX_HEADERS = 100

# JSON strings cannot contain raw newlines, so this only matches between two documents.
_DOCUMENT_BOUNDARY_PATTERN = r"\}[ \t\r]*+\n\s*+\{"
_DOCUMENT_ARRAY_PATTERN = r"(?s)\A\s*+\[(.*)\]\s*+\z"


@dataclass(frozen=True)
class RawInput:
    """A file, directory or glob with its format and options (any Spark CSV option, or ``encoding`` for JSON).

    The format and header flag are validated on construction, before any path is accessed.
    """

    path: str
    file_format: str
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The format must be {' or '.join(FORMATS)}, not {self.file_format!r}"
            )
        parse_header_flag(self.options.get("header", True))


def parse_header_flag(value: bool | str) -> bool:
    """Parse the CSV header flag, which must be ``true`` or ``false`` (case-insensitive)."""
    if str(value).lower() not in ("true", "false"):
        raise ValueError(f"The header flag must be true or false, not {value!r}")
    return str(value).lower() == "true"


def read_forecast_files(spark: SparkSession, source: RawInput) -> DataFrame:
    """Read the twelve feed columns as strings. Only the slot and the three measures are required.

    Unknown columns are rejected, because dropping them could make distinct rows look like duplicates.
    """
    if source.file_format == "csv":
        df = read_csv(
            spark, source, FEED_COLUMNS, required=(SLOT, INITIAL, LATEST, OUTTURN)
        )
        unknown_columns = set(df.columns) - set(FEED_COLUMNS)
    else:
        documents_df = read_json(spark, source)
        field_names_df = documents_df.select(
            F.explode(F.map_keys("members")).alias("name")
        )
        unknown_columns = {
            name
            for (name,) in field_names_df.filter(
                ~F.col("name").isin(*FEED_COLUMNS)
            ).head(1)
        }
        df = documents_df.select(
            *(F.col("members")[name].alias(name) for name in FEED_COLUMNS)
        )
    if unknown_columns:
        raise ValueError(
            f"{source.path} has columns that are not those of the feed: {', '.join(sorted(unknown_columns))}"
        )
    return df.select(*FEED_COLUMNS)


def read_order_files(spark: SparkSession, source: RawInput) -> DataFrame:
    """Read one row per record: the 24 order fields, matched by name or exchange alias, plus extra fields as strings.

    The files are parsed once and checkpointed. The count of documents without ``result.records`` is logged as a
    warning. If every document lacks it, an error is raised so the job does not overwrite its tables with empty ones.
    """
    if source.file_format == "csv":
        df = read_csv(
            spark, source, ORDER_FIELDS, required=("DeliveryStart", "ExecutedVolume")
        )
        members = F.create_map(
            *(
                part
                for name in df.columns
                for part in (F.lit(name), F.col(quoted(name)))
            )
        )
        return expand_extra_fields(
            checkpoint(
                split_known_and_extra_fields(df.select(members.alias("members")))
            )
        )

    raw_records = F.from_json(F.col("members")["result"], "records array<string>")[
        "records"
    ]
    documents_df = read_json(spark, source).select(
        F.explode(F.array(raw_records)).alias("records")
    )
    exploded_df = documents_df.select(
        F.col("records").isNull().alias("lacking"), F.posexplode_outer("records")
    )
    parsed_df = checkpoint(
        split_known_and_extra_fields(
            exploded_df.withColumn(
                "members", F.from_json("col", JSON_MEMBERS_TYPE)
            ).drop("col")
        )
    )
    missing_count, valid_count = parsed_df.agg(
        F.count_if("lacking"), F.count_if(~F.col("lacking"))
    ).first()
    if missing_count and not valid_count:
        raise ValueError(
            f"None of the {missing_count} documents at {source.path} has result.records"
        )
    if missing_count:
        log.warning(
            "%d documents at %s have no result.records", missing_count, source.path
        )
    return expand_extra_fields(
        parsed_df.filter("pos IS NOT NULL").drop("lacking", "pos")
    )


def read_csv(
    spark: SparkSession,
    source: RawInput,
    columns: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Read all CSV columns as strings, using each file's own header. Missing ``columns`` are filled with null.

    Without a header, fields map to ``columns`` by position. Values may span lines, so files are not
    splittable and parallelism depends on the number of files.
    """
    options = {"multiLine": "true", "header": "true", **CSV_DIALECT, **source.options}
    has_header = parse_header_flag(options["header"])
    dfs = [empty_dataframe(spark, build_schema(dict.fromkeys(columns, TEXT)))]
    for first_line, paths in _group_files_by_first_line(
        spark, source, has_header
    ).items():
        # Without an explicit lineSep, Spark also normalizes line endings inside quoted values.
        reader_options = {
            "lineSep": "\r\n" if first_line.endswith("\r") else "\n",
            **options,
        }
        if "\r" in first_line[:-1] and "lineSep" not in options:
            raise ValueError(
                f"The lines of {paths[0]} end in neither LF nor CRLF; name their end as lineSep"
            )
        header = (
            spark.read.options(**reader_options).csv(paths[0], multiLine=False).columns
            if has_header
            else columns
        )
        if missing_columns := [name for name in required if name not in header]:
            raise ValueError(
                f"{paths[0]} lacks the columns {', '.join(missing_columns)}"
            )
        dfs.append(
            spark.read.options(**reader_options).csv(
                paths, build_schema(dict.fromkeys(header, TEXT)), enforceSchema=False
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_json(spark: SparkSession, source: RawInput) -> DataFrame:
    """Read each JSON document as a ``members`` map. Files hold one object, an array, or newline-delimited objects.

    Anything else, such as a truncated document, fails the query with the file path. Each file is parsed by one task.
    """
    files_df = spark.read.text(
        _require_existing_path(spark, source.path), wholetext=True
    )
    text = F.ltrim(
        F.decode(
            F.col("value").cast("binary"), source.options.get("encoding", "UTF-8")
        ),
        F.lit("\ufeff"),
    )
    objects_text = F.regexp_replace(
        F.regexp_replace(text, _DOCUMENT_ARRAY_PATTERN, "$1"),
        _DOCUMENT_BOUNDARY_PATTERN,
        "},{",
    )
    normalized_df = files_df.select(
        F.explode(F.array(objects_text)).alias("listed"), "_metadata.file_path"
    )
    parse_error = F.raise_error(
        F.concat("file_path", F.lit(" does not consist of well-formed JSON objects"))
    )
    documents = F.coalesce(parse_json_objects(F.col("listed")), parse_error)
    return normalized_df.filter(F.col("listed").rlike(r"\S")).select(
        F.explode_outer(documents).alias("members")
    )


def _group_files_by_first_line(
    spark: SparkSession, source: RawInput, has_header: bool
) -> dict[str, list[str]]:
    """Group the paths of non-empty files by header line, or by their first line ending if there is no header."""
    lines_df = spark.read.text(
        _require_existing_path(spark, source.path), lineSep="\n"
    ).filter("_metadata.file_block_start = 0")
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("line")
    )
    first_line = F.min_by("value", "line")
    # Collects one row per file, on the same scale as the file listing Spark already builds.
    first_lines = (
        numbered_df.groupBy("file_path")
        .agg(first_line if has_header else F.regexp_extract(first_line, r"\r\z", 0))
        .collect()
    )
    paths_by_first_line = defaultdict(list)
    for path, line in sorted(first_lines):
        paths_by_first_line[line].append(
            re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(path))
        )
    if len(paths_by_first_line) > MAX_HEADERS:
        raise ValueError(
            f"The files at {source.path} start in {len(paths_by_first_line)} different ways; have they no header?"
        )
    return paths_by_first_line


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not FileSystem(spark, path).matches(path):
        raise FileNotFoundError(f"There is no input at {path}")
    return path
