"""Load, audit and clean an expense ledger on Spark, and compare it with the approved budget."""
