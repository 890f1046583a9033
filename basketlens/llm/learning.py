"""Bounded stratified sampling of labelled documents, and sparse logistic regression on such samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from basketlens.functions.draws import assign_shard
from basketlens.llm.scratch import reduce_partitions
from basketlens.llm.texts import text_or_empty
from basketlens.operators.ordering import top_per_group
from basketlens.runtime import materialize
from basketlens.settings import DEFAULT_SEED

_SHARD_ROWS = 16


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample at most ``max_per_label`` documents for each label in ``labels(doc_id, label)``.

    Documents are sampled by a hash of their id, using only the ids and in small shards, so no label ends
    up in a single task and only the sampled texts are shuffled. Null ids and null labels are excluded.

    Returns the distinct ``(label, text)`` rows.
    """
    if max_per_label < 1:
        raise ValueError(
            f"a sample needs at least one document per label, got {max_per_label}"
        )
    n_shards = max(1, max_per_label // _SHARD_ROWS)
    candidates = (
        labels.select("doc_id", "label")
        .dropna()
        .withColumn("shard", assign_shard(n_shards, "doc_id"))
    )
    id_hash = xxhash64(lit(DEFAULT_SEED), "doc_id")
    sampled_ids = top_per_group(
        candidates, ["label", "shard"], [id_hash, "doc_id"], max_per_label // n_shards
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return reduce_partitions(deduplicated.select("label", "text").distinct())


def fit_logistic(
    examples: DataFrame,
    vocabulary: Sequence[str],
    penalty: float,
    l1_share: float,
    max_iter: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on a bounded table ``examples(terms, scale, label, weight)``.

    Each occurrence of a term adds ``scale`` to its feature. Training runs on a single sorted partition,
    which makes the fit exactly reproducible.

    Returns the weights (one row per term) and intercepts. The weights have one column for two labels,
    and one column per label for more.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "terms", "counts"
    )
    scaler = Interaction(inputCols=["counts", "scale"], outputCol="features")
    sorted_examples = (
        materialize(examples, "examples")
        .coalesce(1)
        .sortWithinPartitions("label", "terms", "scale")
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        elasticNetParam=l1_share,
        standardization=False,
        maxIter=max_iter,
    ).fit(scaler.transform(vectorizer.transform(sorted_examples)))
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()
