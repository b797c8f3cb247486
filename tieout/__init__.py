"""Finance controls on Apache Spark: price checks, ledger reconciliation and budget variance."""
