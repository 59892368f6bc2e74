"""Score texts with an n-gram language model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform estimate and the maximum-likelihood estimates of
every order. The weights depend on the count of the longest known context. They are fitted by
expectation-maximization on held-out training documents, which are excluded from the counts during tuning.

Every n-gram in the training documents is counted by its 63-bit hash. The counts stay sharded and are
never pruned, broadcast or collected.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from knotwork.llm.counting import CountedBlocks, build_word_blocks
from knotwork.llm.tasks.mixtures import Corpus, compute_ngram_keys
from knotwork.llm.tasks.words import COUNTED, TUNING, UNCOUNTED

# The tuning histogram has a fixed number of cells, but that number grows exponentially with the order.
MAX_ORDER = 3

_SCORES_SCHEMA = "doc_id long, in_training boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the model that produced them.

    Attributes:
        scores: one row per input row, with ``doc_id, in_training, n_tokens``; ``n_known``, the number of
            tokens seen in training; and the log10 probability of the text as ``unigram_score`` (unigram
            model with add-0.5 smoothing) and ``score`` (full model).
        training: the counts of training documents, tokens and distinct tokens.
        weights: the weights of the uniform, unigram, bigram, ... estimates, indexed by the length of
            the longest known context and by the log2 of its count.
    """

    scores: DataFrame
    training: Corpus
    weights: np.ndarray


def _tune_interpolation_weights(
    counted_blocks: CountedBlocks, training_corpus: Corpus
) -> np.ndarray:
    tuning_blocks = counted_blocks.with_role(TUNING)
    n_docs, n_words = (
        n or 0
        for n in tuning_blocks.blocks.df.selectExpr(
            "sum(size(doc_ids))", "sum(n_words)"
        ).first()
    )
    retained_corpus = replace(
        training_corpus,
        n_docs=training_corpus.n_docs - n_docs,
        n_tokens=training_corpus.n_tokens - n_docs - n_words,
    )
    cell_counts_df = tuning_blocks.map(
        retained_corpus.histogram, "cell long, n long", totals="totals_without_tuning"
    )
    histogram = (
        cell_counts_df.groupBy("cell")
        .agg(expr("sum(n) AS n"))
        .toArrow()
        .sort_by("cell")
    )
    return training_corpus.tuned_weights(
        histogram["cell"].to_numpy(), histogram["n"].to_numpy()
    )


def score_documents(
    docs: DataFrame, in_training: Column, order: int = 3, tuning_percent: int = 10
) -> ScoredCorpus:
    """Train on the rows where ``in_training`` is true, then score the ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty
    text has only the end token. Every row is counted and scored as is, even with a duplicate or null
    ``doc_id``. All out-of-vocabulary words map to one extra token, so every score is 0 when there are
    no training rows. To score against a trusted corpus, union it with the input and flag its rows.
    An empty table returns no rows. Texts are never split, so task memory scales with the longest text.

    Args:
        tuning_percent: the percentage of training documents, selected by id hash, held out to tune the
            weights. They are included in the final counts.
    """
    if not 1 <= order <= MAX_ORDER or not 0 < tuning_percent < 100:
        raise ValueError(f"order must be 1 to {MAX_ORDER}, and tuning_percent 1 to 99")
    training_role = expr(
        f"if(pmod(xxhash64(doc_id), 100) < {tuning_percent}, {TUNING}, {COUNTED})"
    )
    blocks = build_word_blocks(
        docs, when(in_training, training_role).otherwise(lit(UNCOUNTED))
    )
    counted_blocks = CountedBlocks.of(
        blocks,
        lambda block: compute_ngram_keys(block, order).ravel(),
        keys_per_word=order,
    )
    n_docs = blocks.metrics["counted_docs"]
    n_words = blocks.metrics["counted_words"]
    training_corpus = Corpus(order, n_docs, n_docs + n_words, counted_blocks.n_odd_keys)
    weights = _tune_interpolation_weights(counted_blocks, training_corpus)
    scores_df = counted_blocks.map(
        partial(training_corpus.scores, weights=weights), _SCORES_SCHEMA
    )
    return ScoredCorpus(
        scores_df, training_corpus, weights.reshape(order, -1, order + 1)
    )
