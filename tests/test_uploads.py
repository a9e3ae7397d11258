import datetime as dt
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from tests.support import collect_tuples
from tillcast.functions.text import split_csv_fields, csv_value
from tillcast.jobs.uploads import ingest_uploads, merge_uploads
from tillcast.plans.tables import InputTables
from tillcast.sources.versions import ManifestLog


def parse_csv_reference(line: str) -> list[str] | None:
    """Parse an RFC 4180 line character by character, returning trimmed fields or None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.replace('"', "")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else [field.strip(" ") for field in fields]


def parse_csv_with_spark(spark, lines: list[str]) -> dict[str, list[str] | None]:
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select("line", transform(split_csv_fields(col("line")), csv_value)).collect()
    )


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a," \n', repeat=length)
    ]
    assert parse_csv_with_spark(spark, lines) == {
        line: parse_csv_reference(line) for line in lines
    }


def test_long_lines_are_parsed_without_truncation(spark):
    line = ",".join(['"' + 'x"",' * 100_000 + '"', *["1"] * 100_000])
    assert parse_csv_with_spark(spark, [line])[line] == [
        'x",' * 100_000,
        *["1"] * 100_000,
    ]


def test_reingestion_adds_only_new_files(spark, odd_dir, tmp_path):
    lines = InputTables(spark, odd_dir).upload_lines
    ingest_uploads(lines.filter("file_id <= 2"), str(tmp_path))
    ingest_uploads(lines, str(tmp_path))
    accepted_df, quarantine_df = ingest_uploads(lines, str(tmp_path))
    assert (
        accepted_df.count() + quarantine_df.count()
        == lines.filter("line_no > 1").count()
    )
    assert collect_tuples(quarantine_df.filter("file_id = 4")) == [
        (4, 2, "upload_4.csv", "1,2020-01-01,1.", "no_roles")
    ]


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    tables = InputTables(spark, odd_dir)
    single_batch_df = merge_uploads(
        tables.history(), tables.upload_lines, str(tmp_path / "a")
    ).read()
    for file_filter in ("file_id >= 3", "file_id < 3", "file_id = 1"):
        incremental_table = merge_uploads(
            tables.history(),
            tables.upload_lines.filter(file_filter),
            str(tmp_path / "b"),
        )
    assert collect_tuples(incremental_table.read()) == collect_tuples(single_batch_df)
    updated_row = single_batch_df.filter(
        (col("store_id") == 1) & (col("trade_date") == dt.date(2020, 12, 19))
    ).first()
    assert (updated_row.sales, updated_row.file_id) == (8, 3)


def test_failed_merge_preserves_data_and_completes_on_retry(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = InputTables(spark, odd_dir)
    folder = str(tmp_path / "stopped")
    table = merge_uploads(tables.history(), tables.upload_lines.filter("false"), folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManifestLog, "publish", lambda *_: 1 / 0)
        merge_uploads(tables.history(), tables.upload_lines, folder)
    assert collect_tuples(
        table.read().select(tables.history().columns)
    ) == collect_tuples(tables.history())

    merge_uploads(tables.history(), tables.upload_lines, folder)
    expected_table = merge_uploads(
        tables.history(), tables.upload_lines, str(tmp_path / "undisturbed")
    )
    assert collect_tuples(table.read()) == collect_tuples(expected_table.read())
