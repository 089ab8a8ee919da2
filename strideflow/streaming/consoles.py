"""The two console feeds: decoded risk scores, and decoded customer birth years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strideflow.operators import envelopes, risk
from strideflow.sources.sinks import start_console_sink


def start_risk_console(risk_records: DataFrame, trigger: dict | None = None,
                       checkpoint: str | None = None) -> StreamingQuery:
    """Print (customer, score) of every risk record, one truncated table per micro-batch."""
    return start_console_sink(risk.risk_score_feed(risk_records), truncate=True,
                              checkpoint=checkpoint, trigger=trigger)


def start_birth_year_console(change_records: DataFrame, trigger: dict | None = None,
                             checkpoint: str | None = None) -> StreamingQuery:
    """Print (email, birthYear) of every valid profile write, truncated, per micro-batch."""
    return start_console_sink(envelopes.birth_year_feed(change_records), truncate=True,
                              checkpoint=checkpoint, trigger=trigger)
