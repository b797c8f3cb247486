"""End-to-end CLI tests, from input files to published results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import BUDGET_COLUMNS, build_arrow_table, values
from tieout.cli import main
from tieout.schemas import BUDGET, INPUT_TABLES
from tieout.sources.store import Store

RECORDS = {
    "securities_master": "A,Alpha,Bond,USD,",
    "vendor_prices": "2025-03-03,A,100,feed\n2025-03-04,A,100,feed",
    "internal_prices": "2025-03-03,A,97,2025-03-03 18:00:00",
    "trade_transactions": "1,2025-03-03,A,BUY,1,100,100,X",
    "gl_entries": "1,2025-03-03,X,A,40,0,Purchase",
    "budget_vs_actuals": "Jan-25,Ops,100.1,115.11,Rent",
}


def write_csv_inputs(input_dir, records):
    input_dir.mkdir(parents=True)
    for table in INPUT_TABLES:
        if table.name in records:
            header = ",".join(table.columns)
            (input_dir / table.file_name).write_text(
                f"{header}\n{records[table.name]}\n"
            )


@pytest.fixture
def tieout(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    write_csv_inputs(tmp_path / "in", RECORDS)

    def run(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run


@pytest.fixture
def stored(spark, tmp_path):
    def read(store_dir, table_name, columns):
        return values(Store(spark, f"{tmp_path}/{store_dir}").read(table_name), columns)

    return read


def test_end_of_day_prints_totals(tieout):
    assert "pricing_issues: 1\ngl_breaks: 1\nbudget_material: 0" in tieout(
        "end-of-day @in @out"
    )
    stricter_output = tieout(
        "end-of-day @in @out --flag-low-prices --material-pct 14 --format csv"
    )
    assert "pricing_issues: 2\ngl_breaks: 1\nbudget_material: 1" in stricter_output
    assert "NEEDS REVIEW" in tieout("show @out/report Dashboard")


@pytest.mark.parametrize("load", ["setup-tables", "load-inferred"])
def test_analyses_run_on_explicit_and_inferred_schemas(tieout, stored, load):
    tieout(f"{load} @in @store")
    tieout("price-qa @store @results --high-pct 2")
    tieout("ledger-recon @store @results --as-of 2025-03-06")
    tieout("budget-analysis @store @results --month-order calendar")
    tieout("exception-queue @store @results")
    assert stored("results", "price_exceptions", "severity") == ["HIGH — REVIEW TODAY"]
    assert stored("results", "break_aging", "break_amount days_outstanding") == [
        (60, 3)
    ]
    assert stored("results", "budget_variance", "variance_amount") == [Decimal("15.01")]
    assert len(tieout("show @results").splitlines()) == 16


@pytest.mark.parametrize("load", ["setup-tables", "load-inferred"])
def test_merges_deliveries_from_directory(tieout, stored, tmp_path, load):
    corrections = {
        "securities_master": "A,Renamed,Bond,USD,",
        "vendor_prices": "2025-03-04,A,101,feed",
        "gl_entries": "1,2025-03-03,X,A,100,0,Purchase",
    }
    write_csv_inputs(tmp_path / "new" / "monday", corrections)
    (tmp_path / "new" / "empty (1).csv").write_text("\n")
    (tmp_path / "new" / "internal_prices.csv").touch()
    tieout(f"{load} @in @store")
    assert "empty (1).csv" in tieout("load-deliveries @new @staging")
    quarantined = stored("staging", "quarantined_lines", "file_name reason")
    assert ("internal_prices.csv", "BAD HEADER") in quarantined
    assert "REPLACED" in tieout("merge-prices @new @store")
    assert "Renamed" in tieout("merge-master @new @store")
    assert "RECONCILED" in tieout("merge-ledger @new @store")
    assert "101.0000" in tieout("backfill @store --run-time 2025-03-05")
    tieout("screen-ledger @store")
    assert "vendor_prices" in tieout("compact @store")
    assert stored("store", "gl_entries_passed", "debit") == [100]
    assert stored("store", "merged_prices", "close_price origin") == [(101, "REPLACED")]
    assert stored("store", "backfilled_prices", "close_price action") == [
        (101, "INSERTED")
    ]


def test_changed_cells_are_fully_persisted_after_preview_and_rerun(
    tieout, stored, tmp_path
):
    postings = "\n".join(f"{n},2025-03-05,N{n},A,1,0," for n in range(10, 70))
    write_csv_inputs(tmp_path / "new", {"gl_entries": postings})
    tieout("setup-tables @in @store")
    assert tieout("merge-ledger @new @store").count("NO TRANSACTIONS") == 40
    tieout("merge-ledger @new @store")
    assert tieout("show @store changed_cells --rows 100").count("NO TRANSACTIONS") == 60


def test_review_report_and_open_items_apply_custom_limits(tieout, stored, tmp_path):
    def read_published(dataset, columns):
        arrow_table = pq.read_table(
            tmp_path / "report" / "current" / dataset, columns=columns.split()
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    (tmp_path / "limits.csv").write_text(
        "category,notable_pct,material_pct\nRent,,12\n"
    )
    tieout("setup-tables @in @store")
    tieout("review-report @store @report --high-pct 2 --category-limits @limits.csv")
    assert read_published("Summary", "difference flagged_items highlight") == [
        (60, 2, "FFFF00")
    ]
    assert read_published("Pricing", "severity") == [("HIGH — REVIEW TODAY",)]
    assert read_published("Variance", "materiality") == [("MATERIAL",)]
    tieout("review-report @store @report")
    assert read_published("Variance", "materiality") == [("NOTABLE",)]
    tieout("clear-items @store @items --as-of 2025-03-07")
    assert stored("items", "open_items", "aging_status") == ["AGING — PRIORITY"] * 2


def test_malformed_input_loads_after_cleaning(tieout, stored, tmp_path):
    write_csv_inputs(
        tmp_path / "bad", RECORDS | {"vendor_prices": "2025-03-03,A,$97,feed"}
    )
    assert "REPAIRED" in tieout("clean-folder @bad @diagnosis --format csv")
    assert stored("diagnosis", "failure_log", "path raw_value") == [
        ("vendor_prices.csv", "$97")
    ]
    (cleaned_dir,) = (tmp_path / "diagnosis" / "cleaned").iterdir()
    assert "pricing_issues: 0" in tieout(f"end-of-day {cleaned_dir} @out")
    assert "GL Breaks" in tieout("catch-up @in @out/tables")


def test_query_accepts_custom_dates_and_limits(tieout, stored, sample_dir):
    tieout(
        f"query {sample_dir} @results --name break_aging --as-of 2025-06-01 --aged-days 999"
    )
    assert set(stored("results", "break_aging", "aging_status")) == {"AGING — PRIORITY"}


def test_stream_processes_available_data_and_terminates(tieout, stored, tmp_path):
    landing_dir = tmp_path / "landing" / BUDGET.name
    landing_dir.mkdir(parents=True)
    pq.write_table(
        build_arrow_table(
            BUDGET, BUDGET_COLUMNS, [("Jan-25", "Ops", "Rent", 100, 103)]
        ),
        landing_dir / "a",
    )
    tieout("stream @landing @store --job budget-monitor --notable-pct 2")
    assert stored("store", "budget_monitor", "materiality") == ["NOTABLE"]


def test_watch_deliveries_deduplicates_files_and_rejects_empty_files(
    tieout, stored, tmp_path
):
    prices = {"vendor_prices": "2025-03-05,A,101,feed\n2025-03-06,A,N/A,feed"}
    write_csv_inputs(tmp_path / "new" / "monday", prices)
    (tmp_path / "new" / "monday" / "gl_entries.csv").touch()
    assert "vendor_prices.csv" in tieout("watch-deliveries @new @staging")
    write_csv_inputs(tmp_path / "new" / "sent again", prices)
    tieout("watch-deliveries @new @staging")
    (tmp_path / "new" / "sent again" / "internal_prices.csv").touch()
    tieout("watch-deliveries @new @staging")

    assert stored("staging", "vendor_prices", "close_price") == [101]
    assert sorted(stored("staging", "deliveries", "file_name status n_copies")) == [
        ("gl_entries.csv", "BAD HEADER", 1),
        ("internal_prices.csv", "BAD HEADER", 1),
        ("vendor_prices.csv", "LOADED", 2),
    ]
    reasons = sorted(stored("staging", "quarantined_lines", "reason"))
    assert reasons == ["BAD HEADER", "BAD HEADER", "BAD VALUE"]


def test_parquet_inputs_can_be_queried_and_stored(tieout, sample_dir):
    assert "gl_entries" in tieout(f"query {sample_dir} @results --name row_counts")
    assert "control_total" in tieout(f"refresh-tables {sample_dir} @store")


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("end-of-day @in @out --file gl_entries=ledger.csv", "gl_entries is missing"),
        ("query @in @results --name row_counts --as-of 2025-01-01", "takes no as_of"),
        ("load-deliveries @nowhere @staging", "no folder of deliveries"),
        ("watch-deliveries @nowhere @staging", "no folder of deliveries"),
        ("price-qa @nowhere @results", "no table vendor_prices"),
        ("price-qa @store @results --high-pct 50", "must not fall"),
    ],
)
def test_invalid_usage_exits_with_clear_error_message(tieout, line, reason):
    with pytest.raises(SystemExit, match=reason):
        tieout(line)


def test_invalid_value_error_reports_file_and_column(tieout, tmp_path):
    write_csv_inputs(
        tmp_path / "bad", RECORDS | {"vendor_prices": "2025-03-03,A,$5,feed"}
    )
    with pytest.raises(
        SystemExit, match=r"vendor_prices.csv: close_price .* but is \$5"
    ):
        tieout("end-of-day @bad @out")
