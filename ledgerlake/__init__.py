"""ledgerlake: a Spark-native batch and streaming ETL for customer profiles and transactions.

Delimited profile and transaction files are landed in a raw area, scanned into positional
text fields, deduplicated per key, validated, cleaned and enriched into silver tables, and
rolled up into gold spending tables.  Every step is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans, prunes and pushes down the
whole chain and whole-stage code generation runs it on the JVM.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
