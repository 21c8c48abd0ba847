"""End-to-end tests for the batch job and CLI, from raw files to tables. All file contents are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from galebook.catalog import all_jobs
from galebook.cli import main
from galebook.schemas import DECLARED_TABLES, INITIAL, LATEST, OUTTURN, SLOT
from galebook.sinks.database import DatabaseSettings, DatabaseTarget
from galebook.sinks.targets import FolderTarget
from galebook.sources.files import RawInput, read_forecast_files, read_order_files
from tests.compare import assert_same_rows

FORECAST_CSV = f"""\
recordType,{SLOT},{INITIAL},{LATEST},{OUTTURN}
"two
lines, ""quoted"" \\",03/01/2021 23:00,100 MW,"",12.7
b,03/01/2021 23:30,n/a,2,
b,03/01/2021 23:30,n/a,2,
c,04/01/2021 00:00,300,3,14
d,04/01/2021 00:00,"1,000",4,15
e,,5,5,5
f,4/1/2021 0:30,6,6,6
"""
ORDER = {
    "_id": 1,
    "DeliveryStart": "2021-01-03T23:30:00",
    "ExecutedVolume": 2.5,
    "1P": "9.5",
    "EFA": 6,
}
OTHER_ORDERS = [
    {
        "record_id": 2,
        "DeliveryStart": "2021-01-04T01:00:00+01:00",
        "ExecutedVolume": "10",
        "P1": 3,
    },
    {"record_id": 3, "DeliveryStart": "soon", "ExecutedVolume": 1000, "unknown": [1]},
]
REPORT = [
    ("wind_forecast", 5, 1606.0, None),
    ("linear_orders", 3, None, 1012.5),
    ("delivered_orders", 4, 1700.0, 25.0),
    ("rolling_median", 2, 1700.0, 24.0),
    ("daily_agg", 2, 1700.0, 25.0),
    ("weekly_agg", 2, 1700.0, 25.0),
]


@pytest.fixture
def forecast(tmp_path):
    (tmp_path / "forecast.csv").write_text(FORECAST_CSV)
    return RawInput(str(tmp_path / "forecast.csv"), "csv")


@pytest.fixture
def orders(tmp_path):
    for page, records in enumerate([[ORDER, *OTHER_ORDERS], [ORDER], [], None]):
        (tmp_path / f"page-{page}.json").write_text(
            json.dumps({"result": {"records": records}}, indent=2)
        )
    return RawInput(str(tmp_path / "page-*.json"), "json")


def test_validates_format_before_path(spark):
    with pytest.raises(ValueError, match="csv or json"):
        RawInput("nowhere", "xml")
    with pytest.raises(FileNotFoundError):
        read_forecast_files(spark, RawInput("nowhere", "csv"))


def write_raw_input(directory, file_format, *contents, **options):
    for index, content in enumerate(contents):
        (directory / f"file [{index}].{file_format}").write_bytes(content.encode())
    return RawInput(str(directory), file_format, options)


def test_detects_csv_header_and_line_ending_per_file(spark, tmp_path):
    lf_csv = f'{SLOT},{INITIAL},{LATEST},{OUTTURN}\n"a\nb",1,2,3\n'
    crlf_csv = f'{OUTTURN},{LATEST},{INITIAL},{SLOT}\r\n3,2,1,"a\r\nb"\r\n3,2,1,c\r\n'
    df = read_forecast_files(
        spark, write_raw_input(tmp_path, "csv", lf_csv, crlf_csv, "")
    ).select(SLOT, INITIAL, OUTTURN)
    assert_same_rows(df, [("a\nb", "1", "3"), ("a\r\nb", "1", "3"), ("c", "1", "3")])


def test_maps_headerless_csv_columns_by_position(spark, tmp_path):
    df = read_forecast_files(
        spark,
        write_raw_input(
            tmp_path, "csv", "1;a\n2;b\n", "3;c\r\n", header="FALSE", sep=";"
        ),
    )
    assert_same_rows(
        df.select("Column1", "recordType", SLOT),
        [("1", "a", None), ("2", "b", None), ("3", "c", None)],
    )


def test_rejects_unknown_forecast_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="region"):
        read_forecast_files(
            spark,
            write_raw_input(
                tmp_path, "csv", f"{SLOT},{INITIAL},{LATEST},{OUTTURN},region\n"
            ),
        )


def test_reads_all_json_documents_in_each_file(spark, tmp_path):
    a, b, c, d, e, f = (
        json.dumps({"result": {"records": [{"_id": n, "OrderID": "}\n{"}]}})
        for n in range(6)
    )
    source = write_raw_input(
        tmp_path, "json", f"{a}\n{b}\r\n\n{c}\n", f"\ufeff [{d},\n{e}]\n", f, "[]", ""
    )
    assert_same_rows(
        read_order_files(spark, source).select("record_id", "OrderID"),
        [(n, "}\n{") for n in range(6)],
    )


def test_reads_forecast_from_json_lines(spark, tmp_path):
    df = read_forecast_files(
        spark,
        write_raw_input(
            tmp_path, "json", f'{{"{INITIAL}": 1.5}}\n{{"{INITIAL}": "2 MW"}}'
        ),
    )
    assert_same_rows(df.select(INITIAL), [("1.5",), ("2 MW",)])


def test_rejects_trailing_content_after_json_document(spark, tmp_path):
    with pytest.raises(Exception, match="well-formed"):
        read_order_files(
            spark,
            write_raw_input(
                tmp_path,
                "json",
                '{"result": {"records": []}} {"result": {"records": []}}',
            ),
        )


def test_reads_orders_from_csv(spark, tmp_path):
    source = write_raw_input(
        tmp_path, "csv", "_id,DeliveryStart,ExecutedVolume,Flag\n7,2021-01-01,2.50,y"
    )
    orders_df = read_order_files(spark, source)
    assert_same_rows(
        orders_df.select("record_id", "ExecutedVolume", "P1", "Flag"),
        [(7, "2.50", None, "y")],
    )


def test_logs_documents_missing_records_and_raises_if_all_are_missing(
    spark, orders, tmp_path, caplog
):
    read_order_files(spark, orders)
    assert "1 documents" in caplog.text
    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="None of the 2 documents"):
        read_order_files(
            spark,
            write_raw_input(
                tmp_path / "other",
                "json",
                json.dumps({"records": [ORDER]}),
                '{"result": 5}',
            ),
        )


def test_parses_multiline_and_quoted_csv_values(spark, forecast):
    first_row = read_forecast_files(spark, forecast).first()
    assert (first_row.recordType, first_row[LATEST], first_row.EFA) == (
        'two\nlines, "quoted" \\',
        None,
        None,
    )


def test_rejects_forecast_with_missing_measure_columns(spark, tmp_path):
    (tmp_path / "short.csv").write_text(f"{SLOT}\n")
    with pytest.raises(ValueError, match=OUTTURN):
        read_forecast_files(spark, RawInput(str(tmp_path / "short.csv"), "csv"))


def test_resolves_order_field_aliases(spark, orders):
    orders_df = read_order_files(spark, orders).select(
        "record_id", "ExecutedVolume", "P1"
    )
    assert_same_rows(
        orders_df, [(1, "2.5", 9.5), (1, "2.5", 9.5), (2, "10", 3.0), (3, "1000", None)]
    )


def test_cli_loads_database_and_migrates_to_declared_types(
    spark, forecast, orders, tmp_path
):
    settings_path = tmp_path / "database.json"
    settings_path.write_text(
        json.dumps({"url": "jdbc:derby:memory:batch_job;create=true"})
    )
    input_args = ["--forecast", forecast.path, "--orders", orders.path]
    assert main(["run", *input_args, "--database", str(settings_path)]) == 0
    assert (
        main(
            [
                "run",
                *input_args,
                "--database",
                str(settings_path),
                "--declared-types",
                "--dedupe-orders",
            ]
        )
        == 0
    )
    database = DatabaseTarget(spark, DatabaseSettings.from_file(str(settings_path)))
    for table_name, declared_schema in DECLARED_TABLES.items():
        assert (
            database.read(table_name).schema.simpleString()
            == declared_schema.simpleString()
        )
    assert_same_rows(
        database.read("daily_agg"),
        [(date(2021, 1, 3), 200, 2.5), (date(2021, 1, 4), 1300, 20)],
    )


def test_cli_previews_join_with_exchange_column_names(
    spark, forecast, orders, out_dir, capsys
):
    input_args = ["--forecast", forecast.path, "--orders", orders.path]
    assert (
        main(["run", *input_args, "--out", out_dir, "--exchange-names", "--preview"])
        == 0
    )
    assert "_full_text" in capsys.readouterr().out
    stored_df = FolderTarget(spark, out_dir).read("linear_orders")
    assert_same_rows(stored_df.select("_id", "1P"), [(1, 9.5), (2, 3.0), (3, None)])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            "run --forecast nowhere --orders nowhere --orders-format xml --out unused",
            "csv or json",
        ),
        ("run --forecast nowhere --orders nowhere --out unused", "no input at nowhere"),
        (
            "run --forecast nowhere --forecast-option header=maybe --orders nowhere --out unused",
            "true or false",
        ),
        (
            "run --forecast nowhere --orders nowhere --orders-option header --out unused",
            "NAME=VALUE",
        ),
        ("job unknown --data nowhere", "no job"),
        ("job load_daily_agg --data nowhere", "--out"),
        ("job low_wind_spells --data nowhere --out unused", "--save"),
    ],
)
def test_cli_returns_exit_code_1_for_invalid_arguments(
    spark, capsys, arguments, message
):
    assert main(arguments.split()) == 1
    assert message in capsys.readouterr().err


def test_cli_runs_saves_and_shows_job(spark, awkward_dir, out_dir, capsys):
    for _ in range(2):
        assert (
            main(
                ["job", "frequent_portfolios", "--data", awkward_dir, "--save", out_dir]
            )
            == 0
        )
    capsys.readouterr()
    main(["show", out_dir])
    assert "row_estimate" in capsys.readouterr().out
    main(["unused", out_dir])
    assert len(capsys.readouterr().out.splitlines()) == 1
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
