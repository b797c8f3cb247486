"""Tests for validating and cleaning files on disk. The malformed files are synthetic."""

from decimal import Decimal

from tests.odd_tables import generate_edge_case_rows
from tests.support import row_multiset, feed, local_path, values
from tieout.plans.cleaning import FAILURE_LOG, clean_folder
from tieout.schemas import FEED_FILES
from tieout.sources.delivery_folders import (
    export_deliveries,
    parse_export_path,
    read_delivery_folder,
)
from tieout.sources.store import Store

HEADER = "price_date,security_id,close_price,source"


def test_logs_all_failures_and_copies_recoverable_rows(spark, tmp_path):
    lines = [
        '2025-03-24,"A,""1""","($1,200.5)",',
        "",
        "2025-03-24,B,2,x",
        "24.3.2025,C,$3,x",
        "cut",
    ]
    input_files = {
        "mon day/vendor_prices.csv": "\n".join([f"\ufeff{HEADER}", *lines]),
        "100%/vendor_prices.csv": "",
        "notes.txt": "hello",
    }
    for path, text in input_files.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(text.encode())

    verdicts_df = clean_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert set(
        values(verdicts_df, "path verdict n_sound n_repaired n_lost control_total")
    ) == {
        ("mon day/vendor_prices.csv", "INCOMPLETE", 1, 1, 2, Decimal("-1198.5")),
        ("100%/vendor_prices.csv", "REFUSED", 0, 0, 0, 0),
        ("notes.txt", "REFUSED", 0, 0, 0, 0),
    }
    failure_log_df = Store(spark, str(tmp_path / "out")).read(FAILURE_LOG)
    assert set(values(failure_log_df, "line_no column_name reason repaired_value")) == {
        (1, None, "NO HEADER", None),
        (1, None, "UNKNOWN FILE", None),
        (2, "close_price", "BAD VALUE", Decimal("-1200.5")),
        (5, "price_date", "BAD VALUE", None),
        (5, "close_price", "BAD VALUE", 3),
        (6, "*", "BAD LINE", None),
    }
    (cleaned_path,) = filter(None, values(verdicts_df, "cleaned_path"))
    expected_lines = [HEADER, '2025-03-24,"A,""1""",-1200.5,', lines[2], ""]
    assert local_path(cleaned_path).read_bytes().decode() == "\r\n".join(expected_lines)
    assert all(
        (tmp_path / "in" / path).read_text("utf-8") == text
        for path, text in input_files.items()
    )


def test_exported_files_round_trip_and_cleaned_copies_are_valid(spark, make, tmp_path):
    names = ["", ".", "_hidden", "a/b:c %20+.csv", "~ü"]
    special_name_rows = [
        (-i, name, "2025-03-24", "x") for i, name in enumerate(names, 1)
    ]
    files_df = feed(
        make, *generate_edge_case_rows()[FEED_FILES.name], *special_name_rows
    )
    export_deliveries(files_df, export_dir := str(tmp_path / "in"))
    reloaded_df = read_delivery_folder(spark, export_dir).withColumns(
        parse_export_path()
    )
    assert row_multiset(reloaded_df, "file_id file_name content") == row_multiset(
        files_df, "file_id file_name content"
    )

    first_pass_df = clean_folder(spark, export_dir, str(tmp_path / "out")).filter(
        "problem IS NULL"
    )
    (cleaned_dir,) = (tmp_path / "out" / "cleaned").iterdir()
    second_pass_df = clean_folder(spark, str(cleaned_dir), str(tmp_path / "again"))
    expected_df = first_pass_df.selectExpr(
        "path", "'CLEAN'", "n_sound + n_repaired", "control_total"
    )
    assert row_multiset(
        second_pass_df, "path verdict n_sound control_total"
    ) == row_multiset(expected_df)


def test_distributed_listing_and_read_match_spark_file_source(spark, tmp_path):
    visible_paths = ["top.csv", "a/b/c/d/e/deep.csv.gz", "_day=1/ü %20.csv"]
    for path in [
        *visible_paths,
        "_SUCCESS",
        "a/.draft",
        ".git/x.csv",
        "a/b/c/_tmp/x",
        "x._COPYING_",
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode() + b"\xff")
    (tmp_path / "a" / "empty.csv").touch()

    files_df = read_delivery_folder(spark, str(tmp_path))
    assert files_df.inputFiles() == []
    assert dict(values(files_df, "path content")) == {"a/empty.csv": ""} | {
        path: f"{path}\ufffd" for path in visible_paths
    }
    expected_df = spark.read.load(
        str(tmp_path), "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(path, modificationTime)", "CAST(modificationTime AS timestamp_ntz)"
    )
    assert row_multiset(
        files_df.filter("content != ''"), "file_id received_at"
    ) == row_multiset(expected_df)
