"""Classify alerts as real or false alarms from the score vector alone, using reviews as labels."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.session import cached

_NUM_TOP_SCORES = 3
_PROBABILITY_FLOOR = "1e-7D"


@dataclass(frozen=True)
class FalseAlarmFilter:
    """Logistic regression model of the probability that an alert is real.

    The features are the margins of the top three log scores over the mean log score, and each class's share of the
    probability mass not assigned to the top class: a false alarm tends to put much of it on a similar-looking craft.
    Classes beyond the expected number are pooled into a single share.
    """

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls, examples: DataFrame, n_classes: int, reg_param: float = 0.05
    ) -> "FalseAlarmFilter":
        """Fit on rows of `scores` and `is_real`. Unless both labels are present, the model always predicts 0.5."""
        features_df = _with_features(examples, n_classes)
        labelled_df = features_df.select(
            array_to_vector("features").alias("features"),
            F.expr("int(is_real) AS label"),
        )
        with cached(labelled_df) as train_df:
            if train_df.select("label").distinct().count() < 2:
                return cls(0.0, (0.0,) * (_NUM_TOP_SCORES + n_classes + 1))
            model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(train_df)
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    @classmethod
    def from_table(cls, table: DataFrame) -> "FalseAlarmFilter":
        row = table.first()
        return cls(row.intercept, tuple(row.weights))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"intercept": [self.intercept], "weights": [self.weights]})
        )

    def rate(self, alerts: DataFrame) -> DataFrame:
        """Add the predicted probability `p_real` to rows with valid `scores` of any length."""
        weights = ", ".join(f"{weight!r}D" for weight in self.weights)
        terms = f"zip_with(features, array({weights}), (feature, weight) -> feature * weight)"
        logit = (
            f"aggregate({terms}, {self.intercept!r}D, (total, term) -> total + term)"
        )
        features_df = _with_features(alerts, len(self.weights) - _NUM_TOP_SCORES - 1)
        return features_df.selectExpr(
            "* EXCEPT (features)", f"1 / (1 + exp(-{logit})) AS p_real"
        )


def _with_features(df: DataFrame, n_classes: int) -> DataFrame:
    class_indices = f"sequence(0, greatest(size(scores), {n_classes}) - 1)"
    clipped_scores = f"transform({class_indices}, k -> least(greatest(get(scores, k), {_PROBABILITY_FLOOR}), 1D))"
    mean_log = "aggregate(fractions, 0D, (total, score) -> total + ln(score)) / size(fractions)"
    margins = ", ".join(
        f"ln(coalesce(get(ranked, {k}), {_PROBABILITY_FLOOR})) - mean_log"
        for k in range(_NUM_TOP_SCORES)
    )
    shares = f"transform(fractions, score -> if(score = ranked[0], 0D, least(score / (1 - ranked[0] + {_PROBABILITY_FLOOR}), 1D)))"
    overflow_share = f"least(aggregate(slice(shares, {n_classes + 1}, size(shares)), 0D, (total, share) -> total + share), 1D)"
    features = f"concat(array({margins}), slice(shares, 1, {n_classes}), array({overflow_share})) AS features"
    return (
        df.selectExpr("*", f"{clipped_scores} AS fractions")
        .selectExpr(
            "*", "sort_array(fractions, false) AS ranked", f"{mean_log} AS mean_log"
        )
        .selectExpr("*", f"{shares} AS shares")
        .selectExpr("* EXCEPT (fractions, ranked, mean_log, shares)", features)
    )
