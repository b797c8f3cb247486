"""Test ingestion of CSV inputs and delivered files. All malformed files here are synthetic."""

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_rows
from tests.support import row_multiset, make_feed_file_row, feed, values
from tieout.operators.quality import row_counts
from tieout.plans import loading, screening
from tieout.queries import loading as queries
from tieout.schemas import (
    BUDGET,
    INPUT_TABLES,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TEXT,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources import deliveries
from tieout.sources.csv_files import CsvFolder, InputError, write_csv
from tieout.sources.parquet import read_inputs
from tieout.sources.store import Overwrite

BUDGET_HEADER = ",".join(BUDGET.columns)


@pytest.fixture
def odd(make):
    rows = generate_edge_case_rows()
    return {t.name: make(t, " ".join(t.columns), *rows[t.name]) for t in INPUT_TABLES}


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a folder with a header-only CSV file for each of the six input tables."""
    for table in INPUT_TABLES:
        (tmp_path / table.file_name).write_text(",".join(table.columns) + "\n")
    return CsvFolder(spark, str(tmp_path))


def test_csv_round_trip_preserves_types_and_values(spark, odd, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    folder.export(odd)
    for name, loaded_df in folder.read_all().items():
        assert loaded_df.dtypes == odd[name].dtypes
        assert row_multiset(loaded_df) == row_multiset(odd[name])


def test_csv_round_trip_preserves_special_characters(spark, make, tmp_path):
    alphabet = 'a ,"\\\n\r\t#\0\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    budget_df = make(
        BUDGET, "month category", *[(text, text) for text in [None, *texts]]
    )
    folder = CsvFolder(spark, str(tmp_path))
    write_csv(budget_df, folder.path(BUDGET))
    assert row_multiset(folder.read_typed(BUDGET)) == row_multiset(budget_df)


def test_spreadsheet_export_loads_by_column_name(spark, tmp_path):
    text = "\ufeffcategory,note,actual_amount,budget_amount,department,month\r\n"
    text += '"Rent","x","120.5","","Ops","Jan-25"\r\n'
    (tmp_path / "plan.csv").write_bytes(text.encode())
    folder = CsvFolder(spark, str(tmp_path), {BUDGET.name: "plan.csv"})
    assert values(folder.read_typed(BUDGET)) == [("Jan-25", "Ops", None, 120.5, "Rent")]


def test_input_error_identifies_missing_file_or_column(spark, inputs, tmp_path):
    with pytest.raises(InputError, match="securities_master is missing"):
        CsvFolder(spark, str(tmp_path / "nowhere")).read_typed(SECURITIES_MASTER)
    (tmp_path / VENDOR.file_name).write_text("price_date,security_id,price\n")
    with pytest.raises(InputError, match="lacks the columns close_price, source"):
        inputs.read_all()
    (tmp_path / VENDOR.file_name).write_text("")
    with pytest.raises(InputError, match="lacks the columns price_date"):
        inputs.read_all()


@pytest.mark.parametrize("amount", ["$5", '"1,234.50"', "1.005"])
def test_invalid_amount_raises_instead_of_casting_to_null(inputs, tmp_path, amount):
    (tmp_path / BUDGET.file_name).write_text(
        f"{BUDGET_HEADER}\nJan-25,Ops,{amount},1,Rent\n"
    )
    with pytest.raises(
        PySparkException, match=r"budget_amount must be a decimal\(14,2\)"
    ):
        inputs.read_typed(BUDGET).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_setup_deduplicates_by_key_keeping_first_row(
    spark, inputs, store, tmp_path, configure, multiline
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f"2025-03-03,{'AB'[n % 2]},{500 - n},feed" for n in range(400)] + [
        ",A,1,feed"
    ] * 2
    (tmp_path / VENDOR.file_name).write_text(
        "\n".join([",".join(VENDOR.columns), *lines])
    )
    folder = CsvFolder(spark, inputs.folder, multiline=multiline)
    store.commit({VENDOR.name: Overwrite(spark.range(9))})

    counts = {
        name: table_counts
        for name, *table_counts in values(loading.setup_tables(folder, store))
    }
    assert counts == {table.name: [0, 0] for table in INPUT_TABLES} | {
        VENDOR.name: [4, 398]
    }
    assert sorted(values(store.read(VENDOR.name), "close_price")) == [1, 1, 499, 500]
    assert store.read("vendor_prices_refused").columns == VENDOR.columns
    assert not store.folders(VENDOR.name)[0].startswith(
        tuple(store.superseded_folders())
    )


def test_large_files_are_split_preserving_embedded_newlines(
    inputs, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    records = {
        VENDOR: '2025-03-03,"A,""1""",5,feed',
        GL_ENTRIES: '1,2025-03-03,X,A,5,0,"one\n2,x\ntwo"',
    }
    for table, record in records.items():
        (tmp_path / table.file_name).write_text(
            "\n".join([",".join(table.columns), *[record] * 400])
        )
    loaded_dfs = inputs.read_all()
    assert all(
        len(row_multiset(loaded_dfs[table.name].select(F.spark_partition_id()))) > 10
        for table in records
    )
    assert row_multiset(loaded_dfs[VENDOR.name], "security_id") == {'A,"1"': 400}
    assert row_multiset(loaded_dfs[GL_ENTRIES.name], "description") == {
        "one\n2,x\ntwo": 400
    }


@pytest.mark.parametrize("stray_quote", [False, True])
def test_file_splitting_preserves_records_and_order(
    inputs, store, tmp_path, configure, stray_quote
):
    configure("spark.sql.files.maxPartitionBytes", 301)
    texts = ["".join(chars) for chars in product('é,"\n\r', repeat=3)] + [
        "long\n" * 200
    ]
    quoted_fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    if stray_quote:
        texts[3] = quoted_fields[3] = 'a 5" pipe'
    records = [
        f"{index % 100},,,,,,{field}" for index, field in enumerate(quoted_fields)
    ]
    content = "\r\n".join(["\ufeff" + ",".join(GL_ENTRIES.columns), *records])
    (tmp_path / GL_ENTRIES.file_name).write_bytes(content.encode())
    # With CRLF record delimiters, Spark normalizes CRLF inside a field to LF, even in unsplit files.
    texts = [text.replace("\r\n", "\n") for text in texts]

    assert (len(inputs.read_typed(GL_ENTRIES).inputFiles()) == 1) == stray_quote
    loading.setup_tables(inputs, store)
    assert (
        values(store.read(GL_ENTRIES.name).orderBy("gl_id"), "description")
        == texts[:100]
    )
    assert (
        values(store.read("gl_entries_refused").orderBy("gl_id"), "description")
        == texts[100:]
    )


def test_schema_inference_drops_no_values(spark, odd, store, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    folder.export(odd)
    column_profiles = {
        row[:2]: row for row in loading.load_inferred(folder, store).collect()
    }
    for table in INPUT_TABLES:
        rows = odd[table.name].collect()
        for index, column in enumerate(table.schema):
            profile = column_profiles.pop((table.name, column.name))
            n_values = sum(row[index] not in (None, "") for row in rows)
            assert profile[2:] == (
                index + 1,
                profile.inferred_type,
                n_values,
                len(rows) - n_values,
            )
            assert (profile.inferred_type == "string") == (column.dataType == TEXT)
    assert not column_profiles


def test_schema_inference_preserves_row_counts_on_sample_data(spark, sample_dir):
    expected_counts = {
        name: df.count() for name, df in read_inputs(spark, sample_dir).items()
    }
    column_profiles = queries.load_inferred(spark, sample_dir).collect()
    assert all(
        row.n_values + row.n_nulls == expected_counts[row.tbl]
        for row in column_profiles
    )
    assert {
        row.inferred_type for row in column_profiles if "amount" in row.column_name
    } == {"double"}


def test_deliveries_load_valid_rows_and_quarantine_invalid_rows(make, store):
    lines = [
        '2025-03-24,"A,1",1.5,',
        "",
        "2025-03-24,B,$2,feed",
        "2025-03-24,C",
        '2025-03-24,"D',
    ]
    files_df = feed(
        make,
        make_feed_file_row(1, VENDOR, *lines),
        (2, VENDOR.file_name, "2025-03-24", ""),
        (3, "export.csv", "2025-03-24", "a,b\n1,2"),
    )
    load_status_df = screening.load_deliveries(files_df, store)
    assert sorted(values(load_status_df, "file_id status n_accepted n_rejected")) == [
        (1, "LOADED", 1, 3),
        (2, "BAD HEADER", 0, 0),
        (3, "UNKNOWN FILE", 0, 1),
    ]
    assert values(store.read(VENDOR.name), "security_id close_price source") == [
        ("A,1", 1.5, None)
    ]
    assert sorted(
        values(store.read(screening.QUARANTINE), "file_id line_no reason")
    ) == [
        (1, 4, "BAD VALUE"),
        (1, 5, "BAD LINE"),
        (1, 6, "BAD LINE"),
        (2, 1, "BAD HEADER"),
        (3, 1, "UNKNOWN FILE"),
        (3, 2, "UNKNOWN FILE"),
    ]
    repaired_df = deliveries.repair_amounts(deliveries.parse_lines(files_df))
    assert values(repaired_df) == [(1, 4, "close_price", "$2", 2)]


def test_screening_routes_every_ledger_row_to_passed_or_quarantined(odd, store):
    loading.refresh_tables(odd, store)
    screening.screen_ledger(store)
    for table in (TRANSACTIONS, GL_ENTRIES):
        passed_df, quarantined_df = (
            store.read(f"{table.name}_{suffix}") for suffix in ("passed", "quarantined")
        )
        assert row_multiset(passed_df) + row_multiset(
            quarantined_df.drop("failed_rules")
        ) == row_multiset(odd[table.name])
        assert not passed_df.isEmpty() and all(values(quarantined_df, "failed_rules"))


def test_row_counts_uses_two_stages_for_all_tables(make, odd, store, cost_of):
    loading.refresh_tables(odd | {"empty": make(SECURITIES_MASTER)}, store)
    counts_df = row_counts({name: store.read(name) for name in store.names})
    assert cost_of(counts_df.collect).stages == 2
    expected = [(name, len(generate_edge_case_rows()[name])) for name in odd]
    assert values(counts_df, "tbl n_rows") == [*expected, ("empty", 0)]
