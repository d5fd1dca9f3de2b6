"""Declared schemas of the bank and staffing tables.

Reading with a declared schema (instead of trusting whatever the files say)
makes a job fail fast on a drifted input and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(15, 2)
RATE = DecimalType(10, 6)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()), ("tin", StringType()), ("full_name", StringType()),
    ("phone", StringType()), ("email", StringType()), ("status", StringType()),
    ("created_at", TimestampNTZType()), ("daily_limit_kzt", MONEY),
)

ACCOUNTS = _schema(
    ("account_id", LongType()), ("customer_id", LongType()), ("account_number", StringType()),
    ("currency", StringType()), ("balance", MONEY), ("is_active", BooleanType()),
    ("opened_at", TimestampNTZType()), ("closed_at", TimestampNTZType()),
)

EXCHANGE_RATES = _schema(
    ("rate_id", LongType()), ("from_currency", StringType()), ("to_currency", StringType()),
    ("rate", RATE), ("valid_from", TimestampNTZType()), ("valid_to", TimestampNTZType()),
)

BANK_TRANSACTIONS = _schema(
    ("transaction_id", LongType()), ("from_account_id", LongType()), ("to_account_id", LongType()),
    ("amount", MONEY), ("currency", StringType()), ("exchange_rate", RATE),
    ("amount_kzt", MONEY), ("type", StringType()), ("status", StringType()),
    ("created_at", TimestampNTZType()), ("completed_at", TimestampNTZType()),
    ("description", StringType()),
)

TRANSFER_REQUESTS = _schema(
    ("request_id", LongType()), ("requested_at", TimestampNTZType()),
    ("from_account_number", StringType()), ("to_account_number", StringType()),
    ("amount", MONEY), ("currency", StringType()), ("description", StringType()),
)

SALARY_BATCHES = _schema(
    ("batch_id", LongType()), ("requested_at", TimestampNTZType()),
    ("company_account_number", StringType()), ("payments_json", StringType()),
)

AUDIT_LOG = _schema(
    ("log_id", LongType()), ("table_name", StringType()), ("record_id", LongType()),
    ("action", StringType()), ("old_values", StringType()), ("new_values", StringType()),
    ("changed_by", StringType()), ("changed_at", TimestampNTZType()), ("ip_address", StringType()),
)

DEPARTMENTS = _schema(
    ("dept_id", IntegerType()), ("dept_name", StringType()), ("location", StringType()),
)

STAFF = _schema(
    ("emp_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("dept_id", IntegerType()), ("salary", DecimalType(10, 2)), ("hire_date", DateType()),
    ("manager_id", LongType()), ("email", StringType()), ("status", StringType()),
)

PROJECTS = _schema(
    ("project_id", LongType()), ("project_name", StringType()), ("dept_id", IntegerType()),
    ("budget", DecimalType(12, 2)), ("start_date", DateType()), ("end_date", DateType()),
    ("status", StringType()),
)

ASSIGNMENTS = _schema(
    ("assignment_id", LongType()), ("emp_id", LongType()), ("project_id", LongType()),
    ("hours_worked", DecimalType(5, 1)), ("assignment_date", DateType()),
)

ACCESS_GRANTS = _schema(
    ("record_id", LongType()), ("recorded_at", TimestampNTZType()), ("grantee", StringType()),
    ("kind", StringType()), ("granted", StringType()), ("object_name", StringType()),
    ("action", StringType()),
)

SCHEMAS = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "exchange_rates": EXCHANGE_RATES,
    "bank_transactions": BANK_TRANSACTIONS,
    "transfer_requests": TRANSFER_REQUESTS,
    "salary_batches": SALARY_BATCHES,
    "audit_log": AUDIT_LOG,
    "departments": DEPARTMENTS,
    "staff": STAFF,
    "projects": PROJECTS,
    "assignments": ASSIGNMENTS,
    "access_grants": ACCESS_GRANTS,
}

# Column that identifies a row; rows sharing it are exact copies of one record.
ROW_KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "exchange_rates": "rate_id",
    "bank_transactions": "transaction_id",
    "transfer_requests": "request_id",
    "salary_batches": "batch_id",
    "audit_log": "log_id",
    "departments": "dept_id",
    "staff": "emp_id",
    "projects": "project_id",
    "assignments": "assignment_id",
    "access_grants": "record_id",
}
