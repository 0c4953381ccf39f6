"""Survival prediction: a decision tree learned from the training passengers, applied to the test passengers."""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.plans.passengers import load_voyagers

log = logging.getLogger(__name__)

MISSING = -1.0


def _banded(value: Column, highest: int) -> Column:
    """Whole bands from 0 to ``highest``; missing values are a band of their own."""
    known = value.isNotNull() & ~F.isnan(value)
    return F.when(known, F.greatest(F.least(F.floor(value), F.lit(highest)), F.lit(0)).cast("double")).otherwise(MISSING)


def passenger_features() -> dict[str, Column]:
    """Few distinct values per attribute: sex, class, age in fives, relatives aboard, fare on a log scale,
    port and whether a cabin is known."""
    age, fare = F.col("Age").cast("double"), F.col("Fare").cast("double")
    port = F.coalesce(F.array_position(F.array(*map(F.lit, "SCQ")), F.col("Embarked")), F.lit(0))
    return {
        "f_female": (F.col("Sex") == "female").cast("double"),
        "f_class": F.col("Pclass").cast("double"),
        "f_age": _banded(age / 5, 16),
        "f_family": _banded((F.col("SibSp") + F.col("Parch")).cast("double"), 10),
        "f_fare": _banded(F.log2(F.greatest(fare, F.lit(0.0)) + 1), 12),
        "f_port": port.cast("double"),
        "f_cabin": F.col("Cabin").isNotNull().cast("double"),
    }


def held_out() -> Column:
    """A random fifth of the passengers, the same in every run."""
    return F.pmod(F.xxhash64("PassengerId"), F.lit(5)) == 0


def quality_report(counts: dict[tuple[int, int], int]) -> dict[str, float | None]:
    """Accuracy, and precision, recall and F1 per outcome, from rows counted by (outcome, prediction).
    A figure without any row to judge it by is None."""
    def share(part: int, whole: int) -> float | None:
        return part / whole if whole else None

    report = {"accuracy": share(sum(n for (o, p), n in counts.items() if o == p), sum(counts.values()))}
    for outcome in (0, 1):
        hit = counts.get((outcome, outcome), 0)
        predicted = sum(n for (_, p), n in counts.items() if p == outcome)
        actual = sum(n for (o, _), n in counts.items() if o == outcome)
        report |= {f"precision_{outcome}": share(hit, predicted), f"recall_{outcome}": share(hit, actual),
                   f"f1_{outcome}": share(2 * hit, predicted + actual)}
    return report


def predict_survival(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """(PassengerId, probability, prediction) of every test passenger.

    A fifth of the training passengers is held out; the tree's accuracy, precision, recall and F1 on
    them are logged and attached to the result as ``report``. The others are counted per combination
    of attributes and outcome, and the tree learns from the weighted combinations: their number has a
    fixed bound whatever the number of passengers, and counts add up alike in any order, so the same
    input gives the same tree. If all have one outcome, everybody is given it; without any training
    passenger the chance is one half.
    """
    features = passenger_features()
    people = load_voyagers(spark, data_dir).withColumns(features)
    labelled = people.where((F.col("Split") == "train") & F.col("Survived").isin(0, 1))
    combinations = labelled.where(~held_out()).groupBy(*features, F.col("Survived").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    outcomes = [r["label"] for r in combinations.select("label").distinct().collect()]
    if len(outcomes) == 2:
        gather = VectorAssembler(inputCols=list(features), outputCol="features")
        tree = DecisionTreeClassifier(labelCol="label", weightCol="weight", maxDepth=depth, minWeightFractionPerNode=0.005,
                                      seed=1).fit(gather.transform(combinations))

        def score(df: DataFrame) -> DataFrame:
            found = tree.transform(gather.transform(df)).drop("prediction")
            return found.withColumn("probability", vector_to_array("probability")[1])
    else:
        def score(df: DataFrame) -> DataFrame:
            return df.withColumn("probability", F.lit(outcomes[0] if outcomes else 0.5))

    def predicted(df: DataFrame) -> DataFrame:
        return score(df).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    judged = predicted(labelled.where(held_out())).groupBy(F.col("Survived").cast("int").alias("outcome"), "prediction").count()
    out = predicted(people.where(F.col("Split") == "test")).select("PassengerId", "probability", "prediction")
    out.report = quality_report({(r["outcome"], r["prediction"]): r["count"] for r in judged.collect()})
    log.info("survival on held-out passengers: %s", out.report)
    return out
