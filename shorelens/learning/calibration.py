"""Probability calibration: maps the classifier's reported confidence to its observed accuracy."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.session import checkpoint


def calibrate(reviewed_df: DataFrame) -> DataFrame:
    """Return the accuracy per whole-percent probability `band`, made non-decreasing by isotonic regression.

    `reviewed_df` has a `label`, `probability` and `true_label` per photo. The regression is fitted on aggregated
    counts, so it sees at most 101 rows.
    """
    bands_df = reviewed_df.groupBy(
        F.expr("int(least(greatest(probability, 0), 100)) AS band")
    ).agg(
        F.expr("count(*) AS n_images"),
        F.expr("count_if(label = true_label) AS n_correct"),
    )
    training_df = checkpoint(bands_df).selectExpr(
        "*", "double(band) AS reported", "100 * n_correct / n_images AS observed"
    )
    if training_df.isEmpty():
        return training_df.selectExpr(*bands_df.columns, "observed AS calibrated")
    estimator = IsotonicRegression(
        featuresCol="reported",
        labelCol="observed",
        weightCol="n_images",
        predictionCol="calibrated",
    )
    return (
        estimator.fit(training_df)
        .transform(training_df)
        .select(*bands_df.columns, "calibrated")
    )
