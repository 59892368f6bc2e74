"""Alignment of two tokenizations of the same texts, for transferring labels, logits or embeddings between them.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. B prepends a space to each text, so
one is also prepended for A and included in byte offsets. Special tokens in the input are treated as plain text.

Tokens from both tokenizers are sorted together by start offset. A *group* ends when the next token starts
at or after the end of all preceding tokens. Within a group, each A token has a *link* to every B token
that it overlaps.

A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte. Each
row is a separate document, even with a duplicate or null ``doc_id``. Other columns are ignored, and empty input
returns no rows. Counting and scoring split long texts into windows at spaces, which does not change the
result. :func:`align` returns every token, so it needs about 100 times the memory of the input text.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    monotonically_increasing_id,
)
from sentencepiece import SentencePieceProcessor

from knotwork.llm.bpe import load_vocabulary
from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.counting import checkpoint_and_clean_shuffle
from knotwork.llm.tasks.intervals import CommonPairs, TokenizerPair, pair_counts
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot

# Maximum number of frequent id pairs shipped in the task closure, at 17 bytes each. The rest are looked up by a join.
MAX_COMMON_PAIRS = 2_000_000

_TABLES_PER_TOTAL = 128
_SPACE_MARK = "▁"
_TOKENS_TYPE = "array<struct<id: int, start: int, end: int>>"
_DETAILS_SCHEMA = (
    f"a {_TOKENS_TYPE}, b {_TOKENS_TYPE}, groups array<struct<a_first: int, n_a: int, b_first: int, n_b: int>>, "
    "links array<struct<a: int, b: int>>"
)
_SCORES_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, rare_pairs array<long>, "
    "groups string"
)


def load_tokenizers(
    bpe_path: str | Path, sentencepiece_path: str | Path
) -> TokenizerPair:
    """Load tokenizer A from a ``tokenizers`` library JSON file and tokenizer B from a SentencePiece model."""
    processor = SentencePieceProcessor(
        model_proto=Path(sentencepiece_path).read_bytes()
    )

    def get_token_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    tokens = [
        get_token_bytes(token_id) for token_id in range(processor.get_piece_size())
    ]
    splits_on_spaces = not any(b" " in token.lstrip(b" ") for token in tokens)
    vocabulary = replace(load_vocabulary(bpe_path), specials={})
    return TokenizerPair(
        vocabulary, processor, pa.array(tokens, pa.large_binary()), splits_on_spaces
    )


def align(text: Column | str, tokenizers: TokenizerPair) -> Column:
    """Return the full alignment of each text as ``struct<a, b, groups, links>``, without a shuffle.

    ``a`` and ``b`` list the tokens as ``id, start, end``, using byte offsets. ``groups`` lists ``a_first, n_a,
    b_first, n_b`` and ``links`` lists ``a, b``. Both refer to tokens by their zero-based index in those lists.
    """

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            alignment.details()
            for texts in batches
            for alignment in tokenizers.align(texts)
        )

    return arrow_udf(align_batches, _DETAILS_SCHEMA)(to_valid_utf8(text))


def count_token_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the mapping between the two vocabularies as ``a_id, b_id, n_docs, is_best``.

    ``n_docs`` is the number of documents in which the pair is linked. ``is_best`` marks the pairs with the highest
    count for their ``a_id``, including ties. Map-side aggregation keeps frequent pairs from becoming hot keys.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alignments = (
            windows
            for batch in batches
            for windows in tokenizers.align_in_windows(batch["text"])
        )
        count_tables = chain.from_iterable(map(pair_counts, alignments))
        while chunk := list(islice(count_tables, _TABLES_PER_TOTAL)):
            by_pair = pa.concat_tables(chunk).group_by("pair", use_threads=False)
            yield from by_pair.aggregate([("n_docs", "sum")]).to_batches()

    partial_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_partition_pairs, "pair long, n_docs_sum long"
    )
    id_cols = expr("int(shiftright(pair, 32)) AS a_id"), expr(
        f"int(pair % {2**32}) AS b_id"
    )
    counts = checkpoint_and_clean_shuffle(
        partial_counts.groupBy(*id_cols).agg(expr("sum(n_docs_sum) AS n_docs"))
    ).df
    max_counts = snapshot(counts.groupBy("a_id").agg(expr("max(n_docs) AS highest")))
    return lookup_join(counts, max_counts, "a_id").selectExpr(
        "a_id", "b_id", "n_docs", "n_docs = highest AS is_best"
    )


def score_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame | None = None,
    reduce_groups: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Summarize each document's alignment and score it against a corpus-level token mapping.

    Texts are aligned twice, once for counting and once for scoring. The links are many times larger
    than the texts, so they are recomputed instead of being persisted or shuffled.

    Args:
        counts: the output of :func:`count_token_links` to score against. Computed from ``docs`` by default.
        reduce_groups: maps ``groups`` to a smaller value, such as a hash, before any shuffle.

    Returns:
        ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the number of links whose pair has ``is_best`` set;
        ``count_sum``, the sum of ``n_docs`` over the links; and ``groups``, the token ids formatted as
        ``a1,a2|b1;a3|b2,b3``. A text with no tokens gets zero counts and an empty string.
    """
    counts = count_token_links(docs, tokenizers) if counts is None else counts
    keyed_counts = snapshot(
        counts.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "n_docs", "is_best"
        )
    )
    top_pairs = (
        keyed_counts.df.orderBy(desc("n_docs"), "pair")
        .limit(min(MAX_COMMON_PAIRS, keyed_counts.rows))
        .toArrow()
    )
    common_pairs = CommonPairs(*map(np.asarray, top_pairs.sort_by("pair").columns))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = tokenizers.numerals()
        return (
            common_pairs.scores(windows, id_strings)
            for texts in batches
            for windows in tokenizers.align_in_windows(texts)
        )

    scored_docs = docs.select(
        "doc_id",
        arrow_udf(score_batches, _SCORES_SCHEMA)(to_valid_utf8()).alias("found"),
    ).select("doc_id", "found.*")
    if reduce_groups:
        scored_docs = scored_docs.withColumn("groups", reduce_groups(col("groups")))
    return (
        _add_rare_link_scores(scored_docs, keyed_counts)
        if keyed_counts.rows > MAX_COMMON_PAIRS
        else scored_docs
    ).drop("rare_pairs")


def _add_rare_link_scores(scored_docs: DataFrame, counts: Snapshot) -> DataFrame:
    """Join the pairs that were not shipped in the task closure against ``counts`` and add them to the scores."""
    indexed_docs = snapshot(
        scored_docs.withColumn("row", monotonically_increasing_id())
    ).df
    rare_links = indexed_docs.selectExpr(
        "row", "posexplode(rare_pairs) AS (place, pair)"
    )
    by_row = lookup_join(rare_links, counts, "pair").groupBy("row")
    rare_scores = by_row.agg(
        expr("count_if(is_best) AS rare_n_best"), expr("sum(n_docs) AS rare_count_sum")
    )
    total_exprs = {
        name: expr(f"{name} + zeroifnull(rare_{name})")
        for name in ("n_best", "count_sum")
    }
    return (
        indexed_docs.join(rare_scores.hint("merge"), "row", "left")
        .withColumns(total_exprs)
        .select(*scored_docs.columns)
    )
