"""Tests for the JDBC sink, using an embedded Derby database. All credentials are fake."""

from __future__ import annotations

import json

import pytest
from galebook.sinks.database import DatabaseSettings, DatabaseTarget
from tests.compare import assert_same_rows

LOGIN = {
    "host": "db.example",
    "port": 5432,
    "database": "wind",
    "user": "loader",
    "password": "made-up",
}


@pytest.fixture
def database(spark, tmp_path):
    return DatabaseTarget(
        spark, DatabaseSettings(f"jdbc:derby:memory:{tmp_path.name};create=true")
    )


def test_settings_load_from_file_and_hide_password_in_repr(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"pg": LOGIN}))
    settings = DatabaseSettings.from_file(str(path))
    assert settings.url == "jdbc:postgresql://db.example:5432/wind"
    assert settings.options["password"] == "made-up"
    assert "made-up" not in repr(settings)


def test_rejects_missing_empty_and_incomplete_settings(tmp_path):
    path = tmp_path / "settings.json"
    with pytest.raises(FileNotFoundError):
        DatabaseSettings.from_file(str(path))
    path.write_text("")
    with pytest.raises(ValueError, match="empty"):
        DatabaseSettings.from_file(str(path))
    with pytest.raises(ValueError, match="password"):
        DatabaseSettings.from_mapping(LOGIN | {"password": ""})
    with pytest.raises(ValueError, match="jdbc:"):
        DatabaseSettings.from_mapping({"url": None})


def test_replace_preserves_declared_schema(database, make):
    declared_schema = make("Id long, `1P` decimal(20,6), Note string", []).schema
    database.create("bids", declared_schema)
    for rows in (
        [(1, 1, "old")],
        [(2, 7, ""), (3, None, None), (None, 8, "Zürich " * 9000)],
    ):
        narrow_types_df = make("Id int, `1P` int, Note string", rows)
        database.create("bids", narrow_types_df.schema)
        database.replace("bids", narrow_types_df)
        stored_df = database.read("bids", split_by="Id")
        assert stored_df.schema.simpleString() == declared_schema.simpleString()
        assert_same_rows(stored_df, rows)


def test_replace_rejects_schema_mismatch_and_replace_all_overwrites_schema(
    database, make
):
    database.replace_all({"numbers": make("id int", [(1,)])})
    wider_df = make("name string, id long", [("a", 2**40)])
    with pytest.raises(ValueError, match="other columns"):
        database.replace("numbers", wider_df)
    assert_same_rows(database.read("numbers"), [(1,)])
    database.replace_all({"numbers": wider_df})
    assert_same_rows(database.read("numbers"), wider_df)


def test_failed_replace_preserves_existing_rows(database, make):
    existing_df = make("id int", [(1,)])
    database.create("numbers", existing_df.schema)
    database.replace("numbers", existing_df)
    with pytest.raises(Exception, match="outside the range"):
        database.replace("numbers", make("id long", [(2,), (2**40,)]))
    assert_same_rows(database.read("numbers"), [(1,)])


def test_repeated_task_commit_does_not_duplicate_rows(database, make, monkeypatch):
    input_df = make("id int", [(1,), (2,)])
    database.create("numbers", input_df.schema)
    original_write = DatabaseTarget._write

    def append_twice(target, df, name, mode):
        for _ in range(2 if mode == "append" else 1):
            original_write(target, df, name, mode)

    monkeypatch.setattr(DatabaseTarget, "_write", append_twice)
    database.replace("numbers", input_df)
    assert_same_rows(database.read("numbers"), [(1,), (2,)])


def test_rejects_sql_injection_in_table_name(database, make):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace("bids; DROP TABLE bids", make("id int", []))
