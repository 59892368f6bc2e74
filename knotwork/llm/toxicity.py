"""Toxicity classification with multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. A logistic model scores each
sentence, and a document is toxic if any of its sentences is (noisy-OR). Although it is trained on
document labels alone, the model can also identify the sentences responsible for a prediction.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from knotwork.llm.columns import map_text_batches
from knotwork.llm.sampling import sample_per_label
from knotwork.llm.tasks.sentences import (
    ToxicityModel,
    bags_of,
    count_features,
    fit_noisy_or,
)
from knotwork.llm.tasks.texts import bounded_slices
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot

_BATCH_BYTES = 1 << 19
_COUNT_BYTES = 2 << 20

# Minimum z-score of a cue's count in toxic documents, relative to the count expected by chance.
_MIN_EVIDENCE = 3

# Minimum ratio of a cue's toxic to clean frequency. In a large sample even common words pass the z-score test.
_MIN_RATIO = 2

# Pseudocount added to each cue's clean document count, so that a few toxic occurrences are not enough on their own.
_CLEAN_PRIOR = 5


def _drop_near_copies(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: documents that mostly repeat sentences from earlier ones with the same label.

    Otherwise, many copies of one toxic text would turn all of its benign words into cues.
    """
    split_docs = sample.selectExpr(
        "doc_id",
        "label",
        r"array_except(split(text, '[.!?\n]'), array('')) AS sentences",
    )
    sentences = split_docs.selectExpr(
        "label", "struct(doc_id, size(sentences) AS size) AS doc", "explode(sentences)"
    )
    first_occurrences = sentences.groupBy("label", expr("xxhash64(col)")).agg(
        expr("min(doc) AS doc")
    )
    unique_docs = (
        first_occurrences.groupBy("label", "doc")
        .count()
        .where("2 * count >= doc.size")
        .select("doc.doc_id", "label")
    )
    return lookup_join(sample, snapshot(unique_docs), ["doc_id", "label"])


def _select_candidate_cues(
    sample: DataFrame, toxic_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all words and stems that are strongly associated with toxic documents, and their log-odds."""

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _COUNT_BYTES):
                yield from count_features(
                    batch["text"][row_slice], np.asarray(batch["label"][row_slice])
                ).to_batches()

    counts = sample.select("text", "label").mapInArrow(
        count_partition_features, "feature long, n_toxic long, n_clean long"
    )
    totals = counts.groupBy("feature").agg(
        expr("sum(n_toxic) AS n_toxic"), expr("sum(n_toxic + n_clean) AS n")
    )
    z_score_expr = f"try_divide(n_toxic - n * {toxic_rate}D, sqrt(n * {toxic_rate * (1 - toxic_rate)}D))"
    log_odds_expr = f"greatest(0D, ln((n_toxic + 1) / (n - n_toxic + {_CLEAN_PRIOR})))"
    scored = totals.selectExpr(
        "*", f"{z_score_expr} AS evidence", f"{log_odds_expr} AS leaning"
    )
    candidates = scored.where(f"evidence >= {_MIN_EVIDENCE} OR (n_toxic = n AND n > 1)")
    selected = candidates.where(
        f"n_toxic * {1 - toxic_rate}D >= (n - n_toxic) * {_MIN_RATIO * toxic_rate}D"
    )
    cues = selected.select("feature", "leaning").toArrow().sort_by("feature")
    return cues["feature"].to_numpy(), cues["leaning"].to_numpy()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4000,
    ridge: float = 0.1,
    max_steps: int = 5000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    Other columns are not read. Rows with nulls and texts with no words are ignored, and duplicate
    texts count once. An id with both labels is an example of each class, using its minimum text. If
    there are no toxic examples (e.g. the tables are empty), the model scores everything 0.

    Args:
        docs_per_class: approximate number of whole documents to sample from each class. The sample is
            reweighted to match the class proportions of the labels.
        ridge: strength of the L2 penalty that shrinks each weight towards its cue's count-based estimate.
        max_steps: maximum number of optimizer steps. Fitting stops with a warning if it has not converged.
    """
    distinct_labels = (
        labels.selectExpr("doc_id", "boolean(toxic) AS label").dropna().distinct()
    )
    ids_with_text = docs.where("text IS NOT NULL").select("doc_id").distinct()
    labeled_ids = snapshot(
        distinct_labels.join(ids_with_text, "doc_id"), share="avg(int(label))"
    )
    raw_sample = snapshot(sample_per_label(docs, labeled_ids.df, docs_per_class))
    sample = snapshot(_drop_near_copies(raw_sample.df), share="avg(int(label))")
    base_rate = labeled_ids.metrics["share"]
    sample_toxic_rate = sample.metrics["share"]
    empty_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    if not sample_toxic_rate:
        return empty_model

    cues, log_odds = _select_candidate_cues(sample.df, sample_toxic_rate)
    bag_col = map_text_batches(
        partial(bags_of, cues=cues),
        "text",
        "n_sentences long, sentences array<long>, cues array<int>",
        _BATCH_BYTES,
    )
    clean_weight = (
        (1 - base_rate) / base_rate * sample_toxic_rate / (1 - sample_toxic_rate)
        if sample_toxic_rate < 1
        else 1.0
    )
    weighted = sample.df.withColumn("bag", bag_col).selectExpr(
        "label", "doc_id", f"if(label, 1D, {clean_weight}D) AS importance", "bag.*"
    )
    bags = weighted.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])
    bags = bags.filter(bags["n_sentences"].to_numpy() > 0)
    return (
        fit_noisy_or(bags, cues, log_odds, ridge, max_steps)
        if len(bags)
        else empty_model
    )


def assess_toxicity(
    text: Column | str, model: ToxicityModel, min_sentence_score: float = 0.25
) -> Column:
    """Score each text without a shuffle, returning ``struct<score, sentences>``.

    ``score`` is the probability that at least one sentence is toxic, or 0 if the text is null or has no
    words. ``sentences`` lists those scoring at least ``min_sentence_score``, in order, as ``start, end,
    score``. Character offsets are zero-based and span from a sentence's first word to the end of its last.
    Texts are never split or truncated, so a task's memory usage scales with its longest text.
    """
    return_type = (
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    return map_text_batches(
        partial(model.assess, min_sentence_score=min_sentence_score),
        text,
        return_type,
        _BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Duplicates are all kept or all dropped."""
    return docs.where(assess_toxicity("text", model)["score"] < threshold)
