"""Logistic regression with per-category intercepts and coefficients shared across categories."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, greatest, least, lit

from freshet.workspace import materialize

# Label smoothing: this fraction of each example's weight goes to the opposite label. It keeps the
# optimum finite when a category has only one label, and adds about the same amount to the log loss.
_SMOOTHING = 1e-5
_MIN_PROBABILITY = 1e-9


def fit_logistic(
    training_df: DataFrame, label: str, category: str, numeric_features: Sequence[str]
) -> PipelineModel:
    """Fit the boolean ``label`` on ``category`` and ``numeric_features``. Null is its own category.

    ``numeric_features`` are SQL expressions and become part of the model. Examples with identical
    features are first aggregated into weighted rows, so the solver iterates over a table whose size
    depends on the number of distinct feature values rather than the number of examples.
    """
    numeric_columns = [f"_slope{index}" for index in range(len(numeric_features))]
    feature_exprs = [f"coalesce('=' || {category}, 'null') AS _category"]
    feature_exprs += [
        f"double({feature}) AS {name}"
        for feature, name in zip(numeric_features, numeric_columns)
    ]
    featurizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )

    smoothed_label = f"IF({label}, 1 - {_SMOOTHING}, {_SMOOTHING})"
    label_weights = featurizer.transform(training_df).selectExpr(
        "_category",
        *numeric_columns,
        f"{smoothed_label} AS yes",
        f"1 - {smoothed_label} AS no",
    )
    # A weak uniform prior makes the model predict 0.5 when there are no training examples.
    prior = training_df.sparkSession.sql(
        f"SELECT 'prior', {'0D, ' * len(numeric_columns)} {_SMOOTHING}, {_SMOOTHING}"
    )
    counts = (
        label_weights.union(prior)
        .groupBy("_category", *numeric_columns)
        .agg(expr("sum(yes) AS yes"), expr("sum(no) AS no"))
    )
    weighted_df = counts.selectExpr(
        "_category", *numeric_columns, "stack(2, 1D, yes, 0D, no) AS (_label, _weight)"
    )

    stages = [
        StringIndexer(
            inputCol="_category",
            outputCol="_index",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCol="_index", outputCol="_indicators"),
        VectorAssembler(
            inputCols=["_indicators", *numeric_columns], outputCol="features"
        ),
        LogisticRegression(labelCol="_label", weightCol="_weight", maxIter=200),
    ]
    return PipelineModel(
        [featurizer, *Pipeline(stages=stages).fit(materialize(weighted_df)).stages]
    )


def add_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the positive-class probability predicted by ``model``, clipped to lie strictly between 0 and 1."""
    probability = get(vector_to_array(col("probability")), 1)
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_column))
