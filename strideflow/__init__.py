"""strideflow: Spark jobs for a balance-assessment service.

The package decodes the key-value store's change feed into customer
profiles, decodes risk-score events, joins the two on email, publishes
keyed JSON graph records, and derives assessment, profile and risk
analytics from the raw step clicks.  Every transform is a function from
DataFrames to DataFrames built from Spark SQL expressions, so the same
code runs on batch tables and on Structured Streaming inputs.
"""

__all__ = ["config", "schemas"]
