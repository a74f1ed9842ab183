"""Fit linear models on features defined as SQL expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.operators.frames import to_select_exprs, summarize
from meterhouse.sources.scratch import materialize

# Categories are hashed into this many buckets, so unseen values need no index or special handling.
CATEGORY_HASH_BUCKETS = 512
RIDGE_PENALTY = 0.001
LABEL_STEP = 0.5
# The log-scale residual at which an example's weight is halved.
OUTLIER_SCALE = 0.4
NUM_REFITS = 2


@dataclass(frozen=True)
class Features:
    """Model inputs as ``name: SQL``. Numeric features must be non-null; categorical ones may be null."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add one column per feature."""
        categories = {
            name: f"cast({sql} AS string)" for name, sql in self.categories.items()
        }
        return df.selectExpr(
            "*", *to_select_exprs(self.numbers), *to_select_exprs(categories)
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column to the result of `add_to`."""
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="categories",
            numFeatures=CATEGORY_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "categories"], outputCol="features"
        )
        return assembler.transform(hasher.transform(df))

    def examples(self, df: DataFrame, label: str) -> DataFrame | None:
        """Build training examples with ``features``, ``label`` and ``weight``; None for empty input.

        The input is scanned once. Rows with equal features and similar labels are aggregated into
        one weighted example, which keeps the optimizer's input small.
        """
        labelled = self.add_to(df).withColumn(
            "label", F.expr(f"cast({label} AS double)")
        )
        keys = [
            *self.numbers,
            *self.categories,
            f"rint(label / {LABEL_STEP}) AS label_class",
        ]
        examples = materialize(
            summarize(labelled, keys, label="avg(label)", weight="count(*)")
        )
        return None if examples.isEmpty() else self.vectorize(examples)


def clamped_log1p(expr: str) -> str:
    """Return SQL for ``log1p`` of an expression, with negative inputs clamped to 0."""
    return f"log1p(greatest(double({expr}), 0))"


def log_bucket(expr: str, step: float) -> str:
    """Return SQL that rounds `clamped_log1p` to a multiple of ``step`` to reduce cardinality."""
    return f"(rint({clamped_log1p(expr)} / {step}D) * {step}D)"


def linear_spline_features(
    name: str, log_expr: str, knots: Sequence[float]
) -> dict[str, str]:
    """Build linear spline features over a `clamped_log1p` value, with ``knots`` in original units.

    The spline is linear past the last knot, so unlike a polynomial it extrapolates stably.
    """
    hinges = {
        f"{name}_{i}": f"greatest({log_expr} - log1p({k}D), 0)"
        for i, k in enumerate(knots)
    }
    return {name: log_expr, **hinges}


def estimate_quantity(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, target: str
) -> DataFrame:
    """Add an ``estimate`` of a non-negative target to ``scoring_df``; null without training rows.

    Fits ridge regression on the log of the target, so errors are relative. Outliers are not
    clipped. A Cauchy loss limits their influence instead, via iteratively reweighted least squares:
    each refit downweights examples according to their residuals.
    """
    examples = features.examples(train_df, clamped_log1p(target))
    if examples is None:
        return scoring_df.selectExpr("*", "cast(NULL AS double) AS estimate")
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(examples)
    cauchy_weight = F.expr(
        f"weight / (1 + pow((label - prediction) / {OUTLIER_SCALE}, 2))"
    )
    for _ in range(NUM_REFITS):
        reweighted = (
            model.transform(examples)
            .withColumn("weight", cauchy_weight)
            .drop("prediction")
        )
        model = regression.fit(reweighted)
    predictions = model.transform(features.vectorize(features.add_to(scoring_df)))
    return predictions.selectExpr(
        *scoring_df.columns, "greatest(expm1(prediction), 0) AS estimate"
    )


def estimate_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, target: str
) -> DataFrame:
    """Add the ``probability`` of a boolean target to ``scoring_df``; null without training rows."""
    examples = features.examples(train_df, target)
    if examples is None:
        return scoring_df.selectExpr("*", "cast(NULL AS double) AS probability")
    regression = LogisticRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-4, weightCol="weight"
    )
    predictions = regression.fit(examples).transform(
        features.vectorize(features.add_to(scoring_df))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return predictions.select(*scoring_df.columns, probability)
