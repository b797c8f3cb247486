"""Test the publishing jobs: outputs, sort order, reruns and recovery from interruption."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import (
    GL,
    BUDGET_COLUMNS,
    PRICE,
    TXN_COLUMNS,
    row_multiset,
    day,
    local_path,
    values,
)
from tieout.functions.periods import MonthOrder
from tieout.plans import analyses, end_of_day
from tieout.plans.end_of_day import ReportSettings, run_end_of_day
from tieout.plans.loading import register_parquet_tables
from tieout.plans.publishing import publish_in_place
from tieout.schemas import (
    BUDGET,
    INPUT_TABLES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources import files
from tieout.sources.csv_files import CsvFolder, InputError
from tieout.sources.store import Store


@pytest.fixture
def inputs(spark, make, tmp_path):
    folder = CsvFolder(spark, str(tmp_path / "in"))
    folder.export(
        {
            SECURITIES_MASTER.name: make(
                SECURITIES_MASTER,
                "security_id security_name",
                ("A", 'Alpha, "the first"'),
            ),
            VENDOR.name: make(VENDOR, PRICE, *[(n, "A", 100) for n in (1, 2, 3)]),
            INTERNAL.name: make(INTERNAL, PRICE, (1, "A", 10), (2, "A", 200)),
            TRANSACTIONS.name: make(
                TRANSACTIONS, TXN_COLUMNS, (1, 1, "X", "A", 5), (2, 2, "X", "A", 50)
            ),
            GL_ENTRIES.name: make(GL_ENTRIES, GL, (1, 1, "X", "A", 4, 0)),
            BUDGET.name: make(
                BUDGET, BUDGET_COLUMNS, ("Jan-25", "Ops", "Rent", 100, 101)
            ),
        }
    )
    return folder


def snapshot_store(spark, root):
    store = Store(spark, root)
    return {name: row_multiset(store.read(name)) for name in store.names}


def list_part_files(store, name):
    return sorted(local_path(store.folders(name)[0]).glob("part-*"))


def test_report_has_five_datasets_with_highlights_and_totals(inputs, tmp_path):
    result = run_end_of_day(inputs, str(tmp_path / "out"))
    assert result.totals == {"pricing_issues": 2, "gl_breaks": 1, "budget_material": 0}
    assert result.tables.names == [table.name for table in INPUT_TABLES]
    assert result.report.names == [
        "Pricing Summary",
        "Pricing Detail",
        "GL Reconciliation",
        "Budget Variance",
        "Dashboard",
    ]
    assert set(
        values(result.report.read("Pricing Detail"), "severity severity_highlight")
    ) == {
        ("OK", None),
        ("CRITICAL", "FF0000"),
        ("MISSING PRICE", "FF6600"),
    }
    variance_df = result.report.read("Budget Variance")
    assert values(variance_df, "type_highlight materiality_highlight") == [
        ("FFE0E0", None)
    ]


def test_csv_report_is_readable_by_standard_csv_parser(inputs, tmp_path):
    settings = ReportSettings(signed=False, file_format="csv")
    report = run_end_of_day(inputs, str(tmp_path / "out"), settings).report

    def read_records(name):
        contents = [
            path.read_text(encoding="utf-8") for path in list_part_files(report, name)
        ]
        return [
            record for text in contents for record in csv.DictReader(text.splitlines())
        ]

    assert [tuple(record.values()) for record in read_records("Dashboard")] == [
        ("Pricing – Total Issues", "3", "⚠ NEEDS REVIEW"),
        ("Pricing – Critical", "2", "⚠ NEEDS REVIEW"),
        ("GL Breaks", "1", "⚠ NEEDS REVIEW"),
        ("Budget Material Variances", "0", "✓ CLEAN"),
    ]
    assert read_records("Pricing Detail")[0]["security_name"] == 'Alpha, "the first"'


def test_interrupted_run_preserves_previous_report_and_rerun_replaces_it(
    spark, inputs, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    new_settings = ReportSettings(signed=False)
    report_root = run_end_of_day(inputs, output_dir).report.root
    initial_snapshot = snapshot_store(spark, report_root)

    def interrupt_before_publish(
        spark, path, text, original_create_text=files.create_text
    ):
        if path.startswith(report_root):
            raise KeyboardInterrupt
        original_create_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", interrupt_before_publish)
        run_end_of_day(inputs, output_dir, new_settings)
    assert snapshot_store(spark, report_root) == initial_snapshot

    run_end_of_day(inputs, output_dir, new_settings)
    clean_run_root = run_end_of_day(
        inputs, str(tmp_path / "other"), new_settings
    ).report.root
    assert (
        snapshot_store(spark, report_root)
        == snapshot_store(spark, clean_run_root)
        != initial_snapshot
    )


def test_publish_in_place_exposes_only_latest_version_at_fixed_path(spark, tmp_path):
    folder = tmp_path / "report"
    for n_rows in (5, 0, 3):
        publish_in_place(
            spark, str(folder), {"Some Rows": spark.range(n_rows)}, "parquet"
        )
        assert pq.read_table(folder / "Some Rows").num_rows == n_rows
    assert (
        pq.read_table(tmp_path / "report.earlier" / "000001" / "Some Rows").num_rows
        == 5
    )
    with pytest.raises(ValueError, match="other than a report"):
        publish_in_place(spark, str(tmp_path), {"Some Rows": spark.range(1)}, "parquet")


def test_nothing_is_written_if_an_input_is_missing(spark, inputs, tmp_path):
    incomplete_inputs = CsvFolder(spark, inputs.folder, {BUDGET.name: "absent.csv"})
    with pytest.raises(InputError, match="absent.csv"):
        run_end_of_day(incomplete_inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_datasets_are_globally_sorted_across_part_files(
    spark, sample_dir, store, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    register_parquet_tables(sample_dir, store, *INPUT_TABLES)
    results = Store(spark, str(tmp_path / "results"))
    analyses.run_price_qa(store, results)
    analyses.run_ledger_recon(store, results, day(20))
    analyses.run_budget_analysis(store, results, MonthOrder.CALENDAR)
    assert len(results.names) == 15 and "budget_ytd" in results

    def asc_nulls_first(*columns):
        return lambda row: [
            (row[column] is not None, row[column]) for column in columns
        ]

    sort_keys = {
        "price_coverage": asc_nulls_first("price_date", "security_id"),
        "missing_prices": asc_nulls_first("price_date", "security_id"),
        "price_exceptions": lambda row: (-row["pct_diff"], row["price_date"]),
        "price_daily_summary": asc_nulls_first("price_date"),
        "price_moves": lambda row: -abs(row["day_over_day_chg_pct"]),
        "txn_daily_totals": asc_nulls_first("txn_date", "account_id"),
        "gl_daily_totals": asc_nulls_first("entry_date", "account_id"),
        "ledger_recon": asc_nulls_first("recon_date", "account_id"),
        "break_summary": asc_nulls_first("recon_date"),
        "break_aging": lambda row: (
            -row["days_outstanding"],
            -abs(row["break_amount"]),
        ),
        "budget_variance": lambda row: -abs(row["variance_amount"] or 0),
        "budget_ytd": asc_nulls_first("department"),
    }
    for name, sort_key in sort_keys.items():
        part_files = list_part_files(results, name)
        row_keys = [
            sort_key(row)
            for path in part_files
            for row in pq.read_table(path).to_pylist()
        ]
        assert len(part_files) > 1 and row_keys == sorted(row_keys), name


def test_exception_queue_is_partitioned_by_area(spark, sample_dir, store):
    register_parquet_tables(sample_dir, store, *INPUT_TABLES)
    end_of_day.write_exception_queue(store, store)
    folder = local_path(store.folders(end_of_day.EXCEPTION_QUEUE)[0])
    partitions = {path.name for path in folder.glob("area=*")}
    assert partitions == {"area=PRICE", "area=LEDGER", "area=BUDGET"}


def test_report_summary_counts_all_datasets_in_two_stages(spark, tmp_path, cost_of):
    queries = {
        end_of_day.PRICING_SUMMARY: "VALUES (1), (1) AS part(total_securities)",
        end_of_day.PRICING_DETAIL: "VALUES ('OK'), ('OK'), (NULL) AS part(severity)",
        end_of_day.GL_RECONCILIATION: "SELECT 'BREAK' AS status LIMIT 0",
        end_of_day.BUDGET_VARIANCE: "SELECT 'OK' AS materiality",
        end_of_day.DASHBOARD: "VALUES ('A', 0L), ('B', 7L) AS part(check_name, n_issues)",
    }
    datasets = {name: spark.sql(query) for name, query in queries.items()}
    report = publish_in_place(spark, str(tmp_path / "report"), datasets, "parquet")
    counts_df = end_of_day.summarize_report(report)
    assert cost_of(counts_df.collect).stages == 2
    assert set(values(counts_df)) == {
        ("Pricing Summary", None, 2),
        ("Pricing Detail", "OK", 2),
        ("Pricing Detail", None, 1),
        ("Budget Variance", "OK", 1),
        ("Dashboard", "A", 0),
        ("Dashboard", "B", 7),
    }
