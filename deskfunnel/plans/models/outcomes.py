"""Models that predict the probability of lead approval and shipment buyout.

An *example* is an order at scoring time: `order_id`, the timestamp `at`, the eventual `outcome`,
and features. Features are point-in-time correct: they use only the scored row and earlier ones, so
a score never changes when more of the order's history arrives.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, log2, size

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.carts import decode_id_list, first_id, id_list_contains
from deskfunnel.functions.moves import enters_status, is_approval
from deskfunnel.functions.times import timestamp_literal
from deskfunnel.operators.histories import (
    first_transition,
    follows,
    last_transition,
    filter_history_rows,
    precedes,
)
from deskfunnel.operators.skew import aggregate_in_steps
from deskfunnel.sources.scratch import materialize

_NON_FEATURE_COLUMNS = ("order_id", "at", "outcome")
# Feature hashing keeps the model size fixed regardless of the number of agents and categories.
_NUM_HASHED_FEATURES = 1 << 16
# Precision of the Gaussian (L2) prior on each weight, which shrinks rare agents towards the mean.
_PRIOR_PRECISION = 4.0


def lead_examples(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Build one example per order at its first call, labelled by whether an approval follows."""
    lead_cols = (
        "user_id",
        "old_status_id",
        "duration",
        "cart_total",
        "new_category_id",
    )
    orders = aggregate_in_steps(
        filter_history_rows(logs).filter(
            enters_status(funnel.in_call) | is_approval(funnel)
        ),
        "order_id",
        {"lead": first_transition(enters_status(funnel.in_call), *lead_cols)},
        {"outcome": count_if(is_approval(funnel) & follows("lead")) > 0},
    )
    lead = col("lead")
    return orders.dropna(subset="lead").select(
        "order_id",
        lead["created_at"].alias("at"),
        "outcome",
        lead["user_id"].alias("agent"),
        lead["old_status_id"].alias("queue"),
        _log2_bucket(lead["duration"]).alias("talk_time"),
        *_cart_features(lead, funnel),
    )


def shipment_examples(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Build one example per order at its first shipment.

    The outcome is true if the shipment was bought, false if returned, and null while still open.
    """
    is_shipment = enters_status(funnel.shipped)
    is_settlement = enters_status(funnel.bought, funnel.returned)
    is_approved = is_approval(funnel)
    orders = aggregate_in_steps(
        filter_history_rows(logs).filter(is_approved | is_shipment | is_settlement),
        "order_id",
        {"shipment": first_transition(is_shipment, "cart_total", "new_category_id")},
        {
            "approval": last_transition(
                is_approved & precedes("shipment"), "user_id", "duration"
            ),
            "settlement": first_transition(
                is_settlement & follows("shipment"), "new_status_id"
            ),
        },
    )
    return orders.dropna(subset="shipment").select(
        "order_id",
        col("shipment.created_at").alias("at"),
        (col("settlement.new_status_id") == funnel.bought).alias("outcome"),
        col("approval.user_id").alias("agent"),
        _log2_bucket(col("approval.duration")).alias("talk_time"),
        *_cart_features(col("shipment"), funnel),
    )


EXAMPLE_BUILDERS = {"leads": lead_examples, "shipments": shipment_examples}


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled examples, treating all features as categorical."""
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    labelled = examples.dropna(subset="outcome").withColumn(
        "label", col("outcome").cast("long")
    )
    # One featureless example per class smooths the base rate, and allows training even if the
    # history is empty or contains only one class.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    training = labelled.unionByName(pseudo_examples, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / training.count(),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return `order_id`, `at`, `outcome` and the positive-class `probability` for each example."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *_NON_FEATURE_COLUMNS, probability.alias("probability")
    )


def train_and_score(examples: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on examples before `cutoff`, save the model to a new directory, and score the rest.

    Use `PipelineModel.load(model_path)` with `score` to score later examples without retraining.
    """
    examples = materialize(examples, "examples")
    is_training = col("at") < timestamp_literal(cutoff)
    model = train(examples.filter(is_training))
    model.save(model_path)
    return score(examples.filter(~is_training), model)


def _cart_features(transition: Column, funnel: Funnel) -> list[Column]:
    cart = transition["new_category_id"]
    return [
        first_id(cart).alias("main_category"),
        _log2_bucket(size(decode_id_list(cart))).alias("cart_size"),
        _log2_bucket(transition["cart_total"]).alias("cart_value"),
        id_list_contains(cart, funnel.addon_category).alias("has_addon"),
    ]


def _log2_bucket(amount: Column) -> Column:
    """Bucket an amount by the floor of its base-2 logarithm to limit the influence of outliers."""
    return floor(log2(amount))
