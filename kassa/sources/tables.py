"""Typed readers for the bank's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kassa.sources.schemas import ROW_KEYS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def once(df: DataFrame, name: str) -> DataFrame:
    """Exact repeats of a record counted once.

    In the bank's extracts, rows that share the record key are exact copies,
    so de-duplicating on the key alone gives the distinct rows while hashing a
    single column instead of every column (descriptions can be very long).
    The aggregate is partial on the map side, so copies collapse before the
    shuffle.
    """
    return df.dropDuplicates([ROW_KEYS[name]])


def read_once(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and keep one row per record key."""
    return once(read_table(spark, root, name), name)


# What the reports need to know of a ledger row.
MOVEMENT = ("transaction_id", "from_account_id", "to_account_id", "type", "status", "amount_kzt", "created_at")


class Bank:
    """The bank's tables under one folder, read lazily with declared schemas.

    ``tables`` gives newer versions of some tables by name, such as the accounts after posting.
    ``unique`` names those known to hold every record once, where no repeats need to be removed.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None,
                 unique: Iterable[str] = ()):
        self.spark = spark
        self.root = root
        self.tables = tables or {}
        self.unique = frozenset(unique)

    def raw(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.root, name)

    def once(self, name: str) -> DataFrame:
        return self.raw(name) if name in self.unique else once(self.raw(name), name)

    @property
    def movements(self) -> DataFrame:
        """Ledger rows without rates and descriptions, repeats counted once.

        Repeats agree in every column, so all of these columns can take part in
        removing them.  Filters on any column then still reach the Parquet scan.
        """
        rows = self.raw("bank_transactions").select(*MOVEMENT)
        return rows if "bank_transactions" in self.unique else rows.distinct()

    @property
    def customers(self) -> DataFrame:
        return self.once("customers")

    @property
    def accounts(self) -> DataFrame:
        return self.raw("accounts")

    @property
    def rates(self) -> DataFrame:
        return self.raw("exchange_rates")

    @property
    def ledger(self) -> DataFrame:
        return self.once("bank_transactions")

    @property
    def requests(self) -> DataFrame:
        return self.once("transfer_requests")

    @property
    def batches(self) -> DataFrame:
        return self.once("salary_batches")

    @property
    def audit(self) -> DataFrame:
        return self.once("audit_log")
