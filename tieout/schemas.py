"""Schemas and keys of the input tables used by the control checks."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 4)
MONEY = DecimalType(14, 2)
MONEY_DIFFERENCE = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(24, 2)
PERCENT_LIMIT = DecimalType(5, 2)


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the intended primary key, which the source data may violate.

    A table without a primary key can set ``corrected_by`` to the merge key used for upserts.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    date_column: str | None = None
    corrected_by: tuple[str, ...] = ()

    @property
    def merge_key(self) -> tuple[str, ...]:
        return self.key or self.corrected_by

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_KEY = ("price_date", "security_id")

SECURITIES_MASTER = Table(
    "securities_master",
    _build_schema(
        security_id=TEXT,
        security_name=TEXT,
        asset_class=TEXT,
        currency=TEXT,
        exchange=TEXT,
    ),
    key=("security_id",),
)
VENDOR = Table(
    "vendor_prices",
    _build_schema(price_date=DATE, security_id=TEXT, close_price=PRICE, source=TEXT),
    key=PRICE_KEY,
    date_column="price_date",
)
INTERNAL = Table(
    "internal_prices",
    _build_schema(
        price_date=DATE, security_id=TEXT, close_price=PRICE, loaded_at=TIMESTAMP
    ),
    key=PRICE_KEY,
    date_column="price_date",
)
TRANSACTIONS = Table(
    "trade_transactions",
    _build_schema(
        txn_id=LONG,
        txn_date=DATE,
        security_id=TEXT,
        txn_type=TEXT,
        quantity=LONG,
        price=PRICE,
        amount=MONEY,
        account_id=TEXT,
    ),
    key=("txn_id",),
    date_column="txn_date",
)
GL_ENTRIES = Table(
    "gl_entries",
    _build_schema(
        gl_id=LONG,
        entry_date=DATE,
        account_id=TEXT,
        security_id=TEXT,
        debit=MONEY,
        credit=MONEY,
        description=TEXT,
    ),
    key=("gl_id",),
    date_column="entry_date",
)
BUDGET = Table(
    "budget_vs_actuals",
    _build_schema(
        month=TEXT,
        department=TEXT,
        budget_amount=MONEY,
        actual_amount=MONEY,
        category=TEXT,
    ),
    corrected_by=("month", "department", "category", "budget_amount"),
)
INPUT_TABLES = (SECURITIES_MASTER, VENDOR, INTERNAL, TRANSACTIONS, GL_ENTRIES, BUDGET)

FEED_FILES = Table(
    "feed_files",
    _build_schema(file_id=LONG, file_name=TEXT, received_at=TIMESTAMP, content=TEXT),
    key=("file_id",),
)
VARIANCE_LIMITS = Table(
    "variance_limits",
    _build_schema(category=TEXT, notable_pct=PERCENT_LIMIT, material_pct=PERCENT_LIMIT),
    key=("category",),
)
