"""Test which records and files the validation jobs quarantine. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io

from galebook.plans.ingest import (
    audit_landing_files,
    audit_files,
    profile_order_fields,
    parse_forecast_rows,
    ingest_order_json,
    extract_order_rows,
    parse_json_documents,
)
from galebook.plans.quality import quarantine_bad_orders
from galebook.schemas import DATASETS, FEED_COLUMNS
from galebook.sinks.targets import FolderTarget
from galebook.sources.datasets import read_dataset
from tests.awkward import generate_edge_case_datasets
from tests.compare import assert_same_rows


def test_every_order_is_either_accepted_or_quarantined(spark, awkward_dir, out_dir):
    quarantine_bad_orders(spark, awkward_dir, out_dir)
    target = FolderTarget(spark, out_dir)
    combined_df = target.read("accepted_orders").unionByName(
        target.read("quarantined_orders").drop("reasons")
    )
    assert_same_rows(
        combined_df, read_dataset(spark, awkward_dir, "order_records").distinct()
    )


def test_rejected_and_malformed_files_are_quarantined(spark, awkward_dir, out_dir):
    audit_df = audit_landing_files(spark, awkward_dir, out_dir).select(
        "file_id", "status"
    )
    ingest_order_json(spark, awkward_dir, out_dir)
    target = FolderTarget(spark, out_dir)
    assert_same_rows(
        target.read("quarantined_files").select("file_id", "status"),
        audit_df.filter("status != 'ok'"),
    )
    malformed_df = (
        target.read("malformed_documents").filter("length(body) > 0").select("file_id")
    )
    assert_same_rows(
        malformed_df, audit_df.filter("status = 'malformed'").select("file_id")
    )


def test_csv_parsing_matches_stdlib_reader(make):
    files = generate_edge_case_datasets(seed=1)["landing_files"]
    files.append(
        {
            "file_id": -1,
            "file_format": "csv",
            "body": 'header\r\n""\r\n \r\n,\r\n\r\n"a\r\n\r\nb",NULL',
        }
    )
    expected = []
    for file in files:
        if file["file_format"] == "csv":
            records = [
                record
                for record in csv.reader(io.StringIO(file["body"], newline=""))
                if record
            ]
            padded = [
                (record + [""] * len(FEED_COLUMNS))[: len(FEED_COLUMNS)]
                for record in records[1:]
            ]
            expected += [
                (file["file_id"], *(field or None for field in record))
                for record in padded
            ]
    assert_same_rows(
        parse_forecast_rows(make(DATASETS["landing_files"], files)), expected
    )


def test_unclosed_quote_does_not_affect_other_files(make):
    files = [(1, "csv", 'header\n"never closed,x\n2,y'), (2, "csv", "header\n3,z")]
    parsed_df = parse_forecast_rows(
        make("file_id long, file_format string, body string", files)
    )
    assert [row[:3] for row in parsed_df.collect() if row.file_id == 2] == [
        (2, "3", "z")
    ]


def test_json_type_mismatch_does_not_affect_other_values(make):
    body = '{"result": {"records": [{"record_id": 1, "P1": "high", "V1": 2}, 7, {"record_id": 3}]}}'
    df = extract_order_rows(
        parse_json_documents(
            make("file_id long, file_format string, body string", [(1, "json", body)])
        )
    )
    expected = [(1, 1, None, 2.0), (2, None, None, None), (3, 3, None, None)]
    assert_same_rows(df.select("record_no", "record_id", "P1", "V1"), expected)


def test_json_audit_ingest_and_profile_agree_on_which_files_contain_records(make):
    bodies = [
        '{"result": {"records": [{"record_id": 2, "x": {"a": 1, "a": 2}}, {"record_id": 3}]}}',
        '{"result": {"records": [{"big": 1e999, "y": {"a": 1, "a": 2}}, "{\\"record_id\\": 9}", null]}}',
        '{"_seal": 1, "": "x", "result": {"records": [{"record_id": "4", "x": null, "z": [true], "t": "true"}]}}',
        '{"result": "{\\"records\\": [{}]}"}',
        '{"result": {"records": [{"record_id": 5}]}}, {}',
        '{"result": {"records": [{"record_id": 6}]}}]',
    ]
    files_df = make(
        DATASETS["landing_files"],
        [(n, "", "json", None, body) for n, body in enumerate(bodies)],
    )
    statuses = [
        (0, "ok", 2),
        (1, "ok", 3),
        (2, "ok", 1),
        (3, "ok", 0),
        (4, "malformed", None),
        (5, "malformed", None),
    ]
    assert_same_rows(
        audit_files(files_df).select("file_id", "status", "record_count"), statuses
    )
    records_df = extract_order_rows(parse_json_documents(files_df)).select(
        "file_id", "record_no", "record_id"
    )
    assert_same_rows(
        records_df,
        [(0, 1, 2), (0, 2, 3), (1, 1, None), (1, 2, None), (1, 3, None), (2, 1, 4)],
    )
    types_seen_once = (
        "record_id:string x:object x:null big:number y:object z:array t:string".split()
    )
    profile_df = profile_order_fields(files_df).select(
        "field_name", "json_type", "record_count"
    )
    assert_same_rows(
        profile_df,
        [
            ("record_id", "number", 2),
            *((*pair.split(":"), 1) for pair in types_seen_once),
        ],
    )
