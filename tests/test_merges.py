"""Tests for merging feed deliveries into stored tables, including idempotency."""

from datetime import datetime

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    GL,
    PRICE,
    TXN_COLUMNS,
    row_multiset,
    day,
    make_feed_file_row,
    feed,
    values,
)
from tieout.operators.ledger import build_ledger_cells, ledger_report
from tieout.plans import merges
from tieout.plans.incremental_recon import RECONCILIATION, merge_ledger_deliveries
from tieout.plans.loading import refresh_tables
from tieout.plans.screening import QUARANTINE
from tieout.schemas import (
    FEED_FILES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)


def test_price_upsert_keeps_latest_delivery_and_is_idempotent(make, store):
    existing_df = make(
        VENDOR, PRICE, (1, "A", 1), (1, "A", 2), (1, "B", 3), (1, "B", 3), (1, None, 4)
    )
    refresh_tables({VENDOR.name: existing_df}, store)
    files = feed(
        make,
        make_feed_file_row(
            1, VENDOR, "2025-03-01,A,8,", "2025-03-01,A,,", received_at="2025-03-25"
        ),
        make_feed_file_row(
            2, VENDOR, "2025-03-01,A,7,", "2025-03-02,A,5,", "2025-03-01,,9,", "cut off"
        ),
    )
    assert row_multiset(
        merges.upsert_vendor_prices(files, store), "security_id close_price origin"
    ) == {
        ("A", None, "REPLACED"): 1,
        ("A", 5, "INSERTED"): 1,
        ("B", 3, "KEPT"): 2,
        (None, 4, "KEPT"): 1,
    }
    merged = row_multiset(store.read(VENDOR.name))
    merges.upsert_vendor_prices(files, store)
    assert row_multiset(store.read(VENDOR.name)) == merged
    assert values(store.read(QUARANTINE), "file_id line_no line") == [(2, 5, "cut off")]


def test_replayed_file_does_not_overwrite_newer_correction_until_full_refresh(
    make, store
):
    tables = {table.name: make(table) for table in (VENDOR, TRANSACTIONS, GL_ENTRIES)}

    def merge_and_get_values(day_number):
        received_at = str(day(day_number))
        files = feed(
            make,
            make_feed_file_row(
                day_number,
                VENDOR,
                f"2025-03-01,A,{day_number},",
                received_at=received_at,
            ),
            make_feed_file_row(
                -day_number,
                GL_ENTRIES,
                f"1,2025-03-01,X,A,{day_number},0,",
                received_at=received_at,
            ),
        )
        merge_ledger_deliveries(files, store)
        (price,) = values(
            merges.upsert_vendor_prices(files, store), "close_price origin"
        )
        return *price, *values(store.read(RECONCILIATION), "gl_flow")

    refresh_tables(tables, store)
    assert list(map(merge_and_get_values, [7, 8, 7])) == [
        (7, "INSERTED", 7),
        (8, "REPLACED", 8),
        (8, "KEPT", 8),
    ]
    assert row_multiset(store.read(merges.MERGED_PRICES), "close_price") == {7: 1, 8: 1}
    refresh_tables(tables, store)
    assert merge_and_get_values(7) == (7, "INSERTED", 7)


def test_backfill_fills_only_missing_prices_and_is_idempotent(make, store):
    vendor = make(VENDOR, PRICE, *[(n, "A", 10) for n in (1, 2, 3)])
    internal = make(
        INTERNAL, PRICE, (1, "A", 99), (1, "A", None), (2, "A", None), (2, "A", None)
    )
    refresh_tables({VENDOR.name: vendor, INTERNAL.name: internal}, store)
    backfilled_df = merges.backfill_missing_prices(store, datetime(2025, 3, 22))
    assert row_multiset(backfilled_df, "price_date action") == {
        (day(2), "UPDATED"): 1,
        (day(3), "INSERTED"): 1,
    }
    assert merges.backfill_missing_prices(store, datetime(2025, 3, 23)).isEmpty()
    assert row_multiset(store.read(INTERNAL.name), "close_price") == {
        99: 1,
        None: 1,
        10: 2,
    }


def test_master_history_handles_out_of_order_and_replayed_files(make, store):
    def make_rename_file(file_id, name, received_day):
        return make_feed_file_row(
            file_id,
            SECURITIES_MASTER,
            f"A,{name},,,",
            received_at=str(day(received_day)),
        )

    def merge_and_get_names(*files):
        history = merges.merge_master_history(feed(make, *files), store)
        assert history.filter("valid_to IS NULL").count() == 2
        return values(
            history.filter("security_id = 'A'").orderBy("version_no"), "security_name"
        )

    master = make(
        SECURITIES_MASTER, "security_id security_name", ("A", "Old"), ("B", "Untouched")
    )
    refresh_tables({SECURITIES_MASTER.name: master}, store)
    assert merge_and_get_names(make_rename_file(1, "Old", 26)) == ["Old"]
    assert merge_and_get_names(make_rename_file(2, "New", 25)) == ["Old", "New", "Old"]
    assert merge_and_get_names(
        make_rename_file(1, "Old", 26), make_rename_file(2, "New", 25)
    ) == ["Old", "New", "Old"]
    assert merge_and_get_names(make_rename_file(3, "Old", 25)) == ["Old"]


def assert_reconciliation_is_fresh(store):
    recomputed_df = ledger_report(
        build_ledger_cells(store.read(TRANSACTIONS.name), store.read(GL_ENTRIES.name))
    )
    assert row_multiset(
        store.read(RECONCILIATION).select(recomputed_df.columns)
    ) == row_multiset(recomputed_df)


def test_corrected_item_moves_to_new_date_and_account(make, store):
    tables = {
        TRANSACTIONS.name: make(
            TRANSACTIONS, TXN_COLUMNS, (1, 1, "X", "A", 5), (1, 1, "X", "A", 5)
        ),
        GL_ENTRIES.name: make(GL_ENTRIES, GL, (1, 2, "Y", "A", 5, 0)),
    }
    refresh_tables(tables, store)
    files = feed(
        make, make_feed_file_row(1, TRANSACTIONS, "1,2025-03-02,A,BUY,1,5,5,Y")
    )
    expected = [
        (day(1), "X", "NO GL ENTRY", 10, None, None),
        (day(2), "Y", "NO TRANSACTIONS", -5, "RECONCILED", 0),
    ]
    assert sorted(values(merge_ledger_deliveries(files, store))) == expected

    refresh_tables(tables, store)
    assert sorted(values(merge_ledger_deliveries(files, store))) == expected
    assert_reconciliation_is_fresh(store)


def test_incremental_reconciliation_equals_full_recompute_and_is_idempotent(
    make, store
):
    rows = generate_edge_case_rows()
    tables = (TRANSACTIONS, GL_ENTRIES)
    refresh_tables(
        {t.name: make(t, " ".join(t.columns), *rows[t.name]) for t in tables}, store
    )
    for batch in (rows[FEED_FILES.name][:70], rows[FEED_FILES.name][70:]):
        assert not merge_ledger_deliveries(feed(make, *batch), store).isEmpty()
        assert_reconciliation_is_fresh(store)
    store.compact()
    assert merge_ledger_deliveries(feed(make, *batch), store).isEmpty()
    assert_reconciliation_is_fresh(store)
