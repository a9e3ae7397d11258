import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import make_sales_history, collect_tuples
from tillcast.errors import InputError
from tillcast.operators.profiling import preview
from tillcast.sources import inputs, scratch
from tillcast.sources.csv_files import read_csv, write_csv, write_report
from tillcast.sources.result_tables import (
    append_new,
    read_result,
    overwrite_result,
    list_superseded_paths,
)
from tillcast.sources.roles import standardize_column_names
from tillcast.sources.upsert_table import UpsertTable, replace_by_key
from tillcast.sources.versions import ManifestLog


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str) -> str:
        path = tmp_path / "input.csv"
        path.write_text(text)
        return str(path)

    return write


def with_failing_rows(df):
    """Return a DataFrame that raises an error when a row with sales above 50 is evaluated."""
    return df.withColumn(
        "sales", when(col("sales") > 50, raise_error("stopped")).otherwise(col("sales"))
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["Store", "Date", "Sales"], ["store_id", "trade_date", "sales"]),
        (
            ["Sale Date", "STORE NO", "Net.Sales", "StoreType"],
            ["trade_date", "store_id", "sales", "store_type"],
        ),
        (
            ["store_type", "updated", "store_id", "trade_date"],
            ["store_type", "updated", "store_id", "trade_date"],
        ),
    ],
)
def test_column_roles_are_inferred_from_names(spark, names, expected):
    assert (
        standardize_column_names(
            spark.range(1).select([lit(1).alias(name) for name in names])
        ).columns
        == expected
    )


def test_csv_history_gets_standard_column_names_and_types(spark, csv_file):
    path = csv_file(
        'Store,Date,Sales,Open,StateHoliday,Rain\n1,03/02/2020,5.5,1,"a,\nb",2\n1,04/02/2020,,,0,3\n'
    )
    reports = inputs.read_reports(spark, path, inputs.Layout("dd/MM/yyyy"))
    assert dict(reports.dtypes) == {
        "store_id": "bigint",
        "trade_date": "date",
        "sales": "double",
        "is_open": "int",
        "state_holiday": "string",
        "rain": "int",
        "report_id": "bigint",
    }
    assert collect_tuples(reports) == [
        (1, dt.date(2020, 2, 3), 5.5, 1, "a,\nb", 2, 0),
        (1, dt.date(2020, 2, 4), None, None, "0", 3, 0),
    ]


def test_table_without_store_column_is_read_as_single_series(spark, csv_file):
    horizon = inputs.read_horizon(
        spark, csv_file("Id,Date\n7,20200203\n"), inputs.Layout("yyyyMMdd")
    )
    assert horizon.first().asDict() == {
        "horizon_id": 7,
        "trade_date": dt.date(2020, 2, 3),
        "store_id": 0,
    }


def test_unrecognized_store_column_requires_mapping_or_single_series_option(
    spark, csv_file
):
    path = csv_file(
        "report_id,Shop,Date,Sales\n1,7,2024-05-06,10\n2,8,2024-05-06,20\n3,9,2024-05-06,30\n"
    )
    with pytest.raises(InputError, match="without a store column"):
        inputs.read_reports(spark, path)
    mapped_df = inputs.read_reports(
        spark, path, inputs.Layout(columns={"store_id": "Shop"})
    )
    assert collect_tuples(mapped_df.select("store_id", "sales")) == [
        (7, 10),
        (8, 20),
        (9, 30),
    ]
    assert (
        inputs.read_reports(spark, path, inputs.Layout(single_series=True))
        .filter("store_id = 0")
        .count()
        == 3
    )


@pytest.mark.parametrize(
    ("text", "pattern"), [("01022024", "ddMMyyyy"), ("2024-02-01 00:00:00", None)]
)
def test_dates_are_parsed_from_raw_strings(spark, csv_file, text, pattern):
    reports = inputs.read_reports(
        spark, csv_file(f"Store,Date,Sales\n1,{text},5\n"), inputs.Layout(pattern)
    )
    assert reports.first().trade_date == dt.date(2024, 2, 1)


# Synthetic input files that are deliberately invalid.
@pytest.mark.parametrize(
    ("read", "text", "complaint"),
    [
        (
            inputs.read_reports,
            "Store,Date,Sales\n1,2020-02-03,1\n1,2020-02-30,1\n",
            "not a valid date: 2020-02-30",
        ),
        (
            inputs.read_reports,
            "Store,Date,Sales\n1,2020-02-03,lots\n",
            "not a valid sales: lots",
        ),
        (
            inputs.read_reports,
            "Store,Date,Turnover\n1,2020-02-03,1\n",
            "lacks the columns",
        ),
        (
            inputs.read_reports,
            "Store,Date,Sales\n1,2020-02-03,1\n1,2020-02-03,2\n",
            "without report ids",
        ),
        (
            inputs.read_reports,
            "Store,Date,Sales\n1,2024-05-06 junk,1\n",
            "not a valid date: 2024-05-06 junk",
        ),
        (
            inputs.read_reports,
            "Store,Date,Sales\n1,2024-03,1\n",
            "not a valid date: 2024-03",
        ),
        (inputs.read_horizon, "Store,Date\n1,2024\n", "not a valid date: 2024"),
        (inputs.read_horizon, "Store,Date\n1,soon\n", "not a valid date: soon"),
        (
            inputs.read_horizon,
            "Id,Store,Date\n1,1,2020-02-03\n1,2,2020-02-03\n",
            "repeated key in the horizon",
        ),
        (
            inputs.read_profiles,
            "Store,Size\n1,5\n1,5\n",
            "repeated key in the store profiles",
        ),
        (
            inputs.read_profiles,
            "Store,floor space,FloorSpace\n1,5,5\n",
            "differ only in spelling",
        ),
    ],
)
def test_invalid_input_raises_input_error(spark, csv_file, read, text, complaint):
    with pytest.raises(InputError, match=complaint):
        read(spark, csv_file(text))


@pytest.mark.parametrize("write", [write_csv, write_report])
def test_csv_round_trip_is_lossless(spark, tmp_path, write):
    texts = [
        None,
        "",
        " ",
        ' a "b", c ',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        '"',
        "null",
        "#1",
        "在庫",
        "007",
    ]
    texts.append("\uffff")
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22, math.inf, -math.inf] * 3
    rows = [
        (n, text, number, dt.date(2020, 2, 29))
        for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    df = spark.createDataFrame(rows, "n int, text string, number double, day date")
    written_df = write(df, str(tmp_path / "new" / "out.csv"))
    assert collect_tuples(written_df) == rows
    assert written_df.count() == written_df.select("day").count() == len(rows)


def test_large_csv_is_split_unless_it_has_multiline_records(spark, csv_file):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        for note, is_split in [('"a ""b"", c"', True), ('"two\nlines"', False)]:
            df = read_csv(spark, csv_file("n,note\n" + f"1,{note}\n" * 500))
            assert (df.count(), df.rdd.getNumPartitions() > 1) == (500, is_split)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_multiline_csv_does_not_prevent_splitting_other_files(spark, tmp_path):
    (tmp_path / "large [1].csv").write_text("n,note\n" + "1,plain\n" * 2000)
    (tmp_path / "small 100%.csv").write_text('n,note\n2,"two\nlines"\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        df = read_csv(spark, str(tmp_path))
        assert collect_tuples(df.groupBy("note").count()) == [
            ("plain", 2000),
            ("two\nlines", 1),
        ]
        assert df.rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_preview_is_deterministic_with_order_by(spark):
    df = spark.range(100).repartition(7)
    assert preview(df).count() == 5
    assert collect_tuples(preview(df, 2, order_by=["id"])) == [(0,), (1,)]


def test_write_report_overwrites_with_single_sorted_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    write_report(spark.range(50), str(path))
    write_report(
        spark.range(3, numPartitions=3).select((-col("id")).alias("x")), str(path), "x"
    )
    assert path.read_text() == "x\n-2\n-1\n0\n"


def test_overwrite_result_is_atomic(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_result(spark, root)
    overwrite_result(
        make_sales_history(spark, {1: [1], 2: [2]}), root, partition_by="store_id"
    )
    replacement_df = make_sales_history(spark, {3: [3]})
    overwrite_result(replacement_df, root, partition_by="store_id")
    with pytest.raises(Exception, match="stopped"):
        overwrite_result(
            with_failing_rows(make_sales_history(spark, {4: list(range(99))})), root
        )
    assert collect_tuples(read_result(spark, root)) == collect_tuples(replacement_df)


def test_append_skips_existing_keys_and_ignores_failed_writes(spark, tmp_path):
    root = str(tmp_path)
    df = make_sales_history(spark, {1: list(range(99))})
    append_new(df.filter("sales < 10"), root, ["trade_date"])
    with pytest.raises(Exception, match="stopped"):
        append_new(with_failing_rows(df), root, ["trade_date"])
    append_new(df, root, ["trade_date"])
    assert collect_tuples(
        append_new(df.filter("false"), root, ["trade_date"])
    ) == collect_tuples(df)

    compacted_df = append_new(df, root, ["trade_date"], max_folders=3)
    assert collect_tuples(compacted_df) == collect_tuples(df)
    assert len({path.rpartition("/")[0] for path in compacted_df.inputFiles()}) == 1


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with 120 days for one store in weekly partitions, reopened without ``period_days``."""
    schema = "store_id bigint, trade_date date, sales bigint"
    new_table = UpsertTable(spark, str(tmp_path), schema, period_days=7)
    assert new_table.read().isEmpty()
    new_table.replace(make_sales_history(spark, {1: [1] * 120}))
    return UpsertTable(spark, str(tmp_path), schema)


def test_upsert_writes_only_affected_dates(spark, table):
    for sales in (5, 6):
        files_before = set(table.read().inputFiles())
        updates_df = make_sales_history(spark, {1: [sales], 2: [7]})
        assert table.upsert(updates_df, replace_by_key(["store_id", "trade_date"])) == [
            dt.date(2020, 1, 6)
        ]
        assert collect_tuples(
            read_result(spark, table.root).groupBy("sales").count()
        ) == [(1, 119), (sales, 1), (7, 1)]
        assert (
            spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
            == 2
        )
    (dropped_file,), (superseded_path,) = files_before - set(
        table.read().inputFiles()
    ), list_superseded_paths(spark, table.root)
    assert superseded_path in dropped_file


def test_partition_is_compacted_when_folder_count_reaches_period_days(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "store_id bigint, trade_date date, sales bigint",
        period_days=2,
    )
    for sales in ([1, 2], [3], [None, 4], [5]):
        table.upsert(
            make_sales_history(spark, {1: sales}, start=dt.date(1970, 1, 1)),
            replace_by_key(["store_id", "trade_date"]),
        )
        assert len(table.versions.latest()[1]["folders"]) <= 2
    assert [sales for *_, sales in collect_tuples(table.read())] == [5, 4]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    rows_before = collect_tuples(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            with_failing_rows(make_sales_history(spark, {1: list(range(99))})),
            replace_by_key(["store_id", "trade_date"]),
        )
    assert collect_tuples(table.read()) == rows_before


def test_replace_can_clear_selected_dates_or_entire_table(table):
    empty_df = table.read([])
    table.replace(empty_df, [dt.date(2020, 2, day) for day in range(1, 21)])
    assert table.read().count() == 100
    table.replace(empty_df)
    assert table.read().isEmpty()


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    manifest_log = ManifestLog(spark, str(tmp_path))
    manifest_log.publish(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        manifest_log.publish(1, {"writer": "second"})
    assert manifest_log.latest() == (1, {"writer": "first"})


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_checkpoint_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_session("yarn", {}))
