"""A risk-score model learned from step timings.

Each received score is attributed to the customer's latest completed
assessment at or before the score's event time (an as-of lookup on a merged
time line, so no assessment/score pairs are formed).  The first score after
an assessment is its label.  Features are the cadence statistics of the
assessment's first 30 clicks.  A linear regression is fitted with Spark ML
on a deterministic 80 % of the labelled assessments and evaluated on the
rest.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import checkpoint_root
from strideflow.functions.timefmt import hour_bucket
from strideflow.operators.sequence import last_known

FEATURES = ["duration_seconds", "mean_gap", "stddev_gap", "max_gap"]


def labelled_assessments(intervals: DataFrame, completed: DataFrame,
                         distinct_events: DataFrame) -> DataFrame:
    """Completed assessments with cadence features and the first score they earned."""
    done = completed.select("customer", "assessment_id", F.col("completed_at").alias("t"),
                            F.lit(0).alias("kind"), F.lit(None).cast("float").alias("score"))
    scores = distinct_events.select("customer", F.lit(None).cast("string").alias("assessment_id"),
                                    F.col("risk_ts").alias("t"), F.lit(1).alias("kind"), "score")
    line = done.unionByName(scores)
    attributed = last_known(line, ["customer"], hour_bucket(F.col("t")), ["t", "kind", "assessment_id"],
                            "assessment_id", "scored_for")
    first_score = (attributed.where((F.col("kind") == 1) & F.col("scored_for").isNotNull())
                   .groupBy("customer", F.col("scored_for").alias("assessment_id"))
                   .agg(F.min_by("score", F.struct("t", "score")).alias("score")))
    return intervals.join(first_score, ["customer", "assessment_id"])


def split_column(test_share_percent: int = 20) -> F.Column:
    """Deterministic train/test split by a hash of the assessment id."""
    bucket = F.pmod(F.xxhash64("customer", "assessment_id"), F.lit(100))
    return F.when(bucket < test_share_percent, "test").otherwise("train")


def fit_and_score(labelled: DataFrame) -> DataFrame:
    """Fit on the train split; predict every labelled assessment.

    Columns: customer, assessment_id, split, the features, score (label) and
    prediction.
    """
    checkpoint_root(labelled.sparkSession)
    # Fitting and scoring each read the data; a checkpoint in the shared
    # folder computes the labelled assessments once.
    data = (labelled.withColumn("split", split_column()).na.drop(subset=FEATURES + ["score"])
            .checkpoint(eager=True))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data)
    train = assembled.where(F.col("split") == "train").withColumn("label", F.col("score").cast("double"))
    # The normal-equation solver needs a single pass over the data for four features.
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3,
                             solver="normal").fit(train)
    scored = model.transform(assembled)
    return scored.select("customer", "assessment_id", "split", *FEATURES, "score",
                         F.col("prediction").alias("prediction"))
