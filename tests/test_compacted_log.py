"""Tests for the compacted log that stores streaming micro-batches, and its underlying state file."""

from datetime import date

import pytest

from tests.support import list_data_files, rows_read, settings, values
from tillbook.operators.literals import literal_table
from tillbook.sources.state import StateFile
from tillbook.streaming import compacted
from tillbook.streaming.compacted import CompactedLog

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


@pytest.fixture
def log(spark, tmp_path) -> CompactedLog:
    return CompactedLog(spark, str(tmp_path), "doc string", sorted_by="doc")


def append(log: CompactedLog, batch_id: int, *months: date, doc: str = "R") -> None:
    rows = [(doc, month, batch_id) for month in months]
    log.append(literal_table(log.spark, rows, log.columns), batch_id)


def test_compaction_bounds_file_count_per_month_partition(log, tmp_path):
    for batch_id in range(50):
        append(log, batch_id, MARCH, *[APRIL] * (batch_id % 7 == 0))
    assert values(log.read([MARCH]), "batch") == [(batch_id,) for batch_id in range(50)]
    assert values(log.before(49, [APRIL]), "batch") == [
        (batch_id,) for batch_id in range(0, 49, 7)
    ]
    assert len(list_data_files(tmp_path / f"month={MARCH}")) <= 10
    batch_df, months = log.of(49)
    assert values(batch_df, "month") == [(MARCH,), (APRIL,)] and months == [
        MARCH,
        APRIL,
    ]


def test_retrying_latest_batch_overwrites_it_even_when_empty(log):
    append(log, 0, MARCH)
    append(log, 1, MARCH, APRIL, doc="first try")
    append(log, 1, MARCH, doc="second try")
    assert values(log.read()) == [("R", MARCH, 0), ("second try", MARCH, 1)]
    append(log, 1)
    assert values(log.read()) == [("R", MARCH, 0)] and log.latest_batches() == []


def test_crash_after_any_write_causes_no_data_loss_or_duplicates(log, monkeypatch):
    monkeypatch.setattr(compacted, "SLOTS_PER_TIER", 1)
    original_write = CompactedLog._write
    write_results = []

    def fail_after_every_other_write(*args):
        write_results.append(original_write(*args))
        if len(write_results) % 2:
            raise InterruptedError
        return write_results[-1]

    monkeypatch.setattr(CompactedLog, "_write", fail_after_every_other_write)
    batch_id = 0
    while batch_id < 4:
        try:
            append(log, batch_id, MARCH)
            batch_id += 1
        except InterruptedError:
            pass
        assert values(log.read(), "batch") == [
            (committed_id,) for committed_id in range(batch_id)
        ]


def test_lookup_skips_most_rows_outside_batch_key_range_of_each_series(spark, log):
    docs_df = spark.range(900_000).selectExpr(
        "format_string('F%d-%08d', id % 2, id div 2) AS doc",
        f"DATE'{MARCH}' AS month",
        "0 AS batch",
        "id",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        log.append(docs_df, 0)
    history_df = log.earlier_like(docs_df.where("id >= 880000"), 1, [MARCH])
    with rows_read(spark) as rows_per_stage:
        assert history_df.count() == 20_000
    assert 20_000 <= sum(rows_per_stage) <= 90_000


@pytest.mark.parametrize("keeps_checksum", [True, False])
def test_truncated_state_file_falls_back_to_previous_version(
    spark, tmp_path, keeps_checksum
):
    state = StateFile(spark, str(tmp_path))
    assert state.load() == {}
    state.save({"day": MARCH})
    state.save({"day": APRIL})
    (tmp_path / "odd.json").write_text('{"version": 1, "sta')
    if not keeps_checksum:
        (tmp_path / ".odd.json.crc").unlink()
    assert state.load() == {"day": "2025-03-01"}
    state.save({"day": "ñ"})
    assert state.load() == {"day": "ñ"}
