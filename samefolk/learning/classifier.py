"""Logistic regression match classifier for profile pairs, trained on human review labels."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    nullif,
    substring_index,
)

from samefolk.functions.text import (
    normalize_name,
    normalize_or_null,
    normalize_email,
    jaccard,
    shingles,
    tokens,
)
from samefolk.functions.vectors import cosine_distance, dot
from samefolk.learning.pairs import valid_embedding_or_null, join_pair_attributes
from samefolk.model import UNKNOWN_CITY, UNKNOWN_REGION
from samefolk.sources.warehouse import Warehouse

MODEL_TABLE = "match_classifier"
# The L2 penalty is this value divided by the example count, so the prior weakens with more data.
PRIOR_STRENGTH = 1.0

FEATURES = (
    "constant",
    "has_vectors",
    "distance",
    "same_platform",
    "same_email",
    "same_region",
    "same_city",
    "alias_overlap",
    "mailbox_overlap",
    "bio_overlap",
)


def with_features(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add a ``features`` array of symmetric pair features, filling missing values with 0."""
    joined = join_pair_attributes(
        pairs,
        vectors,
        "platform",
        valid_embedding_or_null(),
        normalize_email("email").alias("email"),
        nullif(normalize_or_null("region"), lit(UNKNOWN_REGION.lower())).alias(
            "region"
        ),
        nullif(normalize_or_null("city"), lit(UNKNOWN_CITY.lower())).alias("city"),
        shingles(normalize_name("alias"), 3).alias("alias"),
        shingles(normalize_name(substring_index("email", "@", 1)), 3).alias("mailbox"),
        array_distinct(tokens("bio")).alias("bio"),
    ).withColumn("distance", cosine_distance("a.embedding", "b.embedding"))
    a, b = col("a"), col("b")
    exprs = (
        {"constant": lit(1), "has_vectors": isnotnull("distance")}
        | {"distance": col("distance")}
        | {
            f"same_{name}": a[name] == b[name]
            for name in ("platform", "email", "region", "city")
        }
        | {
            f"{name}_overlap": jaccard(a[name], b[name])
            for name in ("alias", "mailbox", "bio")
        }
    )
    features = array(
        *(coalesce(exprs[name].cast("double"), lit(0.0)) for name in FEATURES)
    )
    return joined.select(*pairs.columns, features.alias("features"))


@dataclass(frozen=True)
class MatchClassifier:
    """Logistic regression model with one weight per entry in ``FEATURES``."""

    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "MatchClassifier":
        """Fit the model on ``features`` and a non-null ``is_match`` label.

        If either class is missing, return zero weights, which predict 0.5 for every pair.
        """
        class_counts = dict(examples.groupBy("is_match").count().collect())
        if len(class_counts) < 2:
            return cls([0.0] * len(FEATURES))
        training = examples.select(
            array_to_vector(F.slice("features", 2, len(FEATURES))).alias("features"),
            col("is_match").cast("double").alias("label"),
        )
        penalty = PRIOR_STRENGTH / sum(class_counts.values())
        model = LogisticRegression(regParam=penalty, tol=1e-4).fit(training)
        return cls([model.intercept, *model.coefficients.toArray().tolist()])

    @classmethod
    def load(cls, warehouse: Warehouse) -> "MatchClassifier":
        """Load the most recently saved classifier from the warehouse."""
        weights = dict(warehouse.read(MODEL_TABLE).collect())
        return cls([weights[name] for name in FEATURES])

    def store(self, warehouse: Warehouse) -> None:
        """Overwrite the saved model with a human-readable table of ``feature`` and ``weight``."""
        warehouse.replace_model(MODEL_TABLE, feature=FEATURES, weight=self.weights)

    def probability(self) -> Column:
        """Return the match probability predicted from the ``features`` column."""
        return 1 / (1 + exp(-dot("features", self.weights)))
