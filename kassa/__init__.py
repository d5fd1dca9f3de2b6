"""kassa: multi-currency ledger analytics on Apache Spark.

The package is a library of DataFrame-to-DataFrame jobs for a retail bank's
data: relational reporting, data-quality rules that quarantine bad rows,
bulk table changes with audit trails, and ledger work such as as-of currency
conversion, sequential transfer settlement, payroll batches and
suspicious-activity detection.

Layout:
    sources/    declared table schemas, readers and sinks
    functions/  column-expression helpers (money, JSON, dates)
    operators/  reusable operators (as-of rates, global ordering, rules,
                table changes, snapshot diffs, sequential settlement)
    plans/      the jobs themselves, one module per business area
    streaming/  Structured Streaming versions of the ledger jobs
"""

__all__ = ["session"]
