"""Bounded training samples that hold every class, however skewed the labelled rows are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def sample_classes(labelled: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """Up to ``limit`` rows of ``labelled``, about as many of each class as of any other, and rare classes whole.

    Rows that repeat a ``key`` within their class count once. A hash places each
    key in its class; that place times the size of the class estimates the
    key's rank there, and the lowest ranks of all classes are taken. Adds
    ``class_size``, the number of different keys in the row's class.
    """
    labelled = labelled.where(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(key))
    keys = saved(labelled.select(label, "_hash").distinct(), "training-keys")
    # Saved, so that Spark knows how small it is and does not shuffle keys by class.
    sizes = saved(keys.groupBy(label).agg(F.count("*").alias("class_size")), "training-classes")
    place = F.shiftrightunsigned("_hash", 11).cast("double") / float(1 << 53)
    chosen = saved(keys.join(sizes, label).orderBy(place * F.col("class_size"), "_hash", label).limit(limit), "training-chosen")
    others = [c for c in labelled.columns if c not in (label, "_hash")]
    once = labelled.join(chosen, [label, "_hash"]).groupBy(label, "_hash", "class_size").agg(F.min(F.struct(*others)).alias("_row"))
    return once.select(label, "_row.*", "class_size")


def fit_two_classes(estimator, labelled: DataFrame, label: str, key: str, features: Sequence[str], limit: int):
    """``estimator`` fitted on ``features`` and ``label`` (0 or 1) of a sample of ``labelled``; None unless both classes occur.

    Rows are weighted by how many each stands for, so that scores follow the
    true shares of the classes.
    """
    sample = sample_classes(labelled.select(label, key, *features), label, key, limit).withColumn(label, F.col(label).cast("double"))
    sample = VectorAssembler(inputCols=list(features), outputCol="features").transform(sample).select("features", label, "class_size").cache()
    weights = {r[label]: r["size"] / r["n"] for r in sample.groupBy(label).agg(F.max("class_size").alias("size"), F.count("*").alias("n")).collect()}
    if len(weights) < 2:
        return None
    weighted = sample.withColumn("weight", F.when(F.col(label) == 1, weights[1.0]).otherwise(weights[0.0]))
    return estimator.setLabelCol(label).setWeightCol("weight").fit(weighted)
