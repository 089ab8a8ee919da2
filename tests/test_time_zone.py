"""Results do not depend on the session time zone: days and hours are UTC."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.plans import assessments, combined, risk


def _epoch_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("query", [risk.daily_risk_summary, risk.risk_events_valid, risk.score_histogram,
                                   assessments.daily_assessment_activity, assessments.eligible_assessments,
                                   combined.monthly_risk_by_birth_decade, combined.risk_graph_current_profile])
def test_same_result_in_another_time_zone(spark, data_root, query):
    base = f"{data_root}/sf0.001"
    before = _epoch_rows(query(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = _epoch_rows(query(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
