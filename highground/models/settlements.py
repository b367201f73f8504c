"""Models that impute missing settlement tags.

Labelled rows whose id is divisible by 5 are held out as ``test``, so model error can be measured from each output.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame

from highground.functions.sql import double, named_exprs, is_in, quoted
from highground.models.fitting import fit_linear, with_features
from highground.operators.elements import POPULATION_EXPR, select_located_nodes
from highground.operators.staging import stage, stage_and_measure

SETTLEMENT_KINDS = ("city", "town", "village", "hamlet")

# Larger settlements have more complete tags. No feature reads the place or population tag, which are the labels.
TAG_FEATURES = {
    "has_name": "tags['name'] IS NOT NULL",
    "has_translations": "exists(map_keys(tags), key -> startswith(key, 'name:'))",
    "has_postal_code": "tags['postal_code'] IS NOT NULL",
    "is_seat": "tags['admin_level'] IS NOT NULL",
    "is_regional_seat": "coalesce(tags['admin_level'] IN ('2', '3', '4'), false)",
    "is_capital": "tags['capital'] IS NOT NULL",
}
# Bucket populations by half-powers of two, which gives at most 63 buckets for a 32-bit integer.
SIZE_CLASS_EXPR = "floor(2 * log2(people))"
MAX_TREE_BINS = 256


def _train_test_split_expr(is_labelled: str) -> str:
    return (
        f"IF({is_labelled}, IF(node_id % 5 = 0, 'test', 'train'), 'unknown') AS split"
    )


def _select_settlements(elements: DataFrame, condition: str) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in TAG_FEATURES.items())
    return select_located_nodes(
        elements,
        condition,
        "tags['place'] AS kind",
        f"{POPULATION_EXPR} AS people",
        *feature_exprs,
    )


def estimate_populations(elements: DataFrame) -> DataFrame:
    """Compute ``estimated_people`` for every settlement by regressing log population on its kind and tags."""
    settlements, train_stats = stage_and_measure(
        _select_settlements(
            elements, is_in("tags['place']", SETTLEMENT_KINDS)
        ).selectExpr("*", _train_test_split_expr("people > 0")),
        fewest="min(IF(split = 'train', people, NULL))",
        most="max(IF(split = 'train', people, NULL))",
    )
    estimate_expr = double(train_stats["most"] or 1)
    if train_stats["fewest"] != train_stats["most"]:
        features = [
            *(f"kind = {quoted(kind)}" for kind in SETTLEMENT_KINDS),
            *TAG_FEATURES,
        ]
        log_population = fit_linear(
            settlements.filter("split = 'train'"), features, "ln(people)"
        )
        estimate_expr = f"least(greatest(exp({log_population}), {train_stats['fewest']}), {train_stats['most']})"
    return settlements.selectExpr(
        "node_id", "split", "people", f"{estimate_expr} AS estimated_people"
    )


def classify_settlements(elements: DataFrame) -> DataFrame:
    """Compute ``predicted_kind`` for every populated settlement with a decision tree over its size and tags.

    All features are discrete, so the tree is trained on pre-aggregated counts of their combinations. This
    takes one pass over the settlements and produces the same tree regardless of partitioning.
    """
    settlements, train_stats = stage_and_measure(
        _select_settlements(
            elements, f"tags['place'] IS NOT NULL AND {POPULATION_EXPR} > 0"
        ).selectExpr(
            "*",
            _train_test_split_expr(is_in("kind", SETTLEMENT_KINDS)),
            f"{SIZE_CLASS_EXPR} AS size_class",
        ),
        kinds="collect_set(IF(split = 'train', kind, NULL))",
    )
    classes = [kind for kind in SETTLEMENT_KINDS if kind in train_stats["kinds"]] or [
        "village"
    ]
    if len(classes) == 1:
        return settlements.selectExpr(
            "node_id", "kind", "split", f"{quoted(classes[0])} AS predicted_kind"
        )

    features = ["size_class", *TAG_FEATURES]
    classes_expr = f"array({', '.join(map(quoted, classes))})"
    train_df = stage(
        settlements.filter("split = 'train'")
        .groupBy(
            *features, *named_exprs(label=f"array_position({classes_expr}, kind) - 1")
        )
        .agg(*named_exprs(weight="count(*)"))
    )
    tree = DecisionTreeClassifier(
        weightCol="weight",
        maxDepth=5,
        maxBins=MAX_TREE_BINS,
        minWeightFractionPerNode=0.005,
        seed=0,
    )
    predictions = tree.fit(with_features(train_df, features)).transform(
        with_features(settlements, features)
    )
    return predictions.selectExpr(
        "node_id",
        "kind",
        "split",
        f"{classes_expr}[CAST(prediction AS INT)] AS predicted_kind",
    )
