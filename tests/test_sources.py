"""Tests for schema validation, sinks and staged table writes."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import build_arrow_table, list_data_files, values
from tillbook.operators.controls import ControlTotalError, check_control_totals
from tillbook.operators.literals import literal_table
from tillbook.sources import staged
from tillbook.sources.csv import read_csv_text, write_csv
from tillbook.sources.schemas import SchemaError
from tillbook.sources.sinks import read_table, replace_partitions
from tillbook.sources.staged import StagedTable
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder, get_shared_folder

SCHEMA = "day date, amount int"
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "country": ["SV"], "config_id": [1]}),
        tmp_path / "pos_session.parquet",
    )
    expected_message = (
        "pos_session.id is string, expected bigint; pos_session.config_name is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        Sources(spark, tmp_path)["pos_session"]
    with pytest.raises(SchemaError):
        Sources(spark, tmp_path).stream("pos_session")


def test_nested_fields_are_validated(spark, tmp_path):
    table = build_arrow_table("journal_entry", [{}]).drop_columns("entry_lines")
    lines = pa.array([[{"account": "23", "profit_code": "A", "debit": 1.5}]])
    pq.write_table(
        table.append_column("entry_lines", lines), tmp_path / "journal_entry.parquet"
    )
    with pytest.raises(
        SchemaError, match=r"entry_lines.debit is double.*entry_lines.credit is missing"
    ):
        Sources(spark, tmp_path)["journal_entry"]


def test_schema_validation_ignores_case_and_extra_columns(spark, tmp_path):
    data = {
        "Extra": [0],
        "ID": [1],
        "Country": ["SV"],
        "CONFIG_ID": [2],
        "Config_Name": ["A"],
    }
    pq.write_table(pa.table(data), tmp_path / "pos_session.parquet")
    row = Sources(spark, tmp_path)["pos_session"].first()
    assert row.asDict() == {
        "id": 1,
        "country": "SV",
        "config_id": 2,
        "config_name": "A",
    }


def test_reads_sources_partitioned_by_country(spark, tmp_path):
    rows = [{"id": 1, "country": "SV"}, {"id": 2, "country": "MX"}]
    pq.write_to_dataset(
        build_arrow_table("pos_session", rows),
        tmp_path / "pos_session.parquet",
        ["country"],
    )
    assert values(Sources(spark, tmp_path)["pos_session"], "id", "country") == [
        (1, "SV"),
        (2, "MX"),
    ]


def test_default_output_is_unique_folder_under_checkpoint_dir(spark):
    first_path = resolve_output_folder(spark, None)
    second_path = resolve_output_folder(spark, None)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_partitions_clears_targets_without_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    initial_df = literal_table(spark, [(FIRST, 1), (SECOND, 2), (THIRD, 3)], SCHEMA)
    replace_partitions(initial_df, path, "day", [FIRST, SECOND, THIRD])
    files_before = list_data_files(tmp_path / f"day={THIRD}")
    replace_partitions(
        literal_table(spark, [(FIRST, 10)], SCHEMA), path, "day", [FIRST, SECOND]
    )
    assert values(read_table(spark, path, SCHEMA)) == [(FIRST, 10), (THIRD, 3)]
    assert list_data_files(tmp_path / f"day={THIRD}") == files_before


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#x",
        "text",
        "null",
        "\ufeffñ",
    ]
    rows = [(text, str(key), "p") for key, text in enumerate(texts)]
    df = literal_table(spark, rows, "text string, key string, part string")
    write_csv(df, str(tmp_path / "csv"), ["part"])
    assert values(read_csv_text(spark, str(tmp_path / "csv"), df.columns)) == values(df)


def test_control_totals(spark):
    source_df = literal_table(spark, [(1,), (2,)], "amount int")
    check_control_totals("fact", source_df, literal_table(spark, [(3,)], "amount int"))
    with pytest.raises(ControlTotalError, match="fact"):
        check_control_totals("fact", source_df, source_df.where("amount = 1"))


def test_staged_replace_is_idempotent(spark, tmp_path):
    table = StagedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace("load", literal_table(spark, [(FIRST, 1), (SECOND, 2)], SCHEMA))
    for _ in range(2):
        table.replace(
            "double", table.read([FIRST]).selectExpr("day", "amount * 2 AS amount")
        )
    assert values(table.read()) == [(FIRST, 2), (SECOND, 2)]


def test_failure_during_staging_leaves_table_unchanged(spark, tmp_path):
    table = StagedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace("load", literal_table(spark, [(FIRST, 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            "broken", table.read().selectExpr("day", "raise_error('stopped') AS amount")
        )
    assert values(table.read()) == [(FIRST, 1)]
    assert table.needs("broken")


def test_read_returns_new_data_after_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = StagedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(
        "load", literal_table(spark, [(FIRST, 1), (SECOND, 2), (THIRD, 3)], SCHEMA)
    )

    def clear_partition_and_fail(df, partition_by):
        df.drop("day").limit(0).write.mode("overwrite").parquet(
            f"{tmp_path}/current/day={FIRST}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staged, "partition_writer", clear_partition_and_fail)
        table.replace(
            "tenfold",
            table.read([FIRST, SECOND]).selectExpr("day", "amount * 10 AS amount"),
        )

    expected = [(FIRST, 10), (SECOND, 20), (THIRD, 3)]
    assert values(table.read()) == expected
    assert values(table.read([FIRST])) == expected[:1]
    assert not table.needs("tenfold")
    assert values(read_table(spark, f"{tmp_path}/current", SCHEMA)) == expected
