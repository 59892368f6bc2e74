"""Group spelling variants using an inverted index of variable-length grams (after Li, Wang and Yang, 2007).

Fixed-length grams produce long posting lists when common and carry little information when rare. Here a
frequent gram is extended until it is rare, which keeps posting lists short. Each word records how many of
its grams a single edit can destroy, which bounds how many of its lists a neighbor can be missing from.

Posting lists are merged using this bound: each word probes two short lists, at least one of which must
contain any neighbor, and checks the entries against its other lists by signature. The remaining candidates
are verified by edit distance. All of this runs in the partition that holds the list, so only matching
pairs are shuffled, and there are no false negatives.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.counting import checkpoint_and_clean_shuffle
from knotwork.llm.tasks.grams import (
    POSTINGS_SCHEMA,
    MIN_GRAM_LENGTH,
    WORD_END,
    WORD_START,
    GramDictionary,
)
from knotwork.plans.sizing import partitions_for, shuffle_partitions_for
from knotwork.plans.skew import salted_grid_join, lookup_join
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# The dictionary is serialized with the tasks, so it is pruned to the most frequent grams. This makes some
# posting lists longer but does not affect the results.
DICTIONARY_GRAMS = 500_000

# Long posting lists are joined in grid cells of this many probes by this many entries.
POSTINGS_PER_CELL = 5000

_POSTINGS_PER_WORD = 12

# Estimated number of entries each posting is compared with, used to size the join's shuffle partitions.
_COMPARISONS_PER_POSTING = 32

# Edit distance is quadratic in word length. For long words, binary search for the first mismatch instead
# and compare the suffixes after it.
_IS_LONG_WORD = "length(word) > 64"
_EQUAL_AFTER_ONE_EDIT = """aggregate(
    sequence(int(log2(length(other))), 0, -1),
    0,
    (n, bit) -> if(left(word, n + (1 << bit)) = left(other, n + (1 << bit)), n + (1 << bit), n),
    n -> substr(word, n + 2 + length(word) - length(other)) = substr(other, n + 2)
)"""


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id, word`` for each match of ``pattern`` in the full ``text``, with A-Z lowercased.

    Null or empty text produces no words. Rows with a duplicate or null ``doc_id`` are included.
    """
    matches = docs.select(
        "doc_id",
        explode(regexp_extract_all(to_valid_utf8(), lit(pattern), 0)).alias("run"),
    )
    # translate() is slow and most words are already lowercase, so skip it where possible.
    lowercase_sql = f"if(lower(run) = run, run, translate(run, '{ascii_uppercase}', '{ascii_lowercase}'))"
    return matches.selectExpr("doc_id", f"{lowercase_sql} AS word")


def build_gram_dictionary(
    words: DataFrame, max_list: int = 100, longest: int = 8
) -> GramDictionary:
    """Count the grams of distinct ``word`` rows, and keep those that occur more than ``max_list`` times."""
    if max_list < 1 or longest < MIN_GRAM_LENGTH:
        raise ValueError(
            f"max_list must be positive, and longest at least {MIN_GRAM_LENGTH}"
        )
    padded_words = words.selectExpr(
        f"concat('{WORD_START}', word, '{WORD_END}') AS marked"
    )
    windows = padded_words.selectExpr(
        f"explode(regexp_extract_all(marked, '(?s)(?=(.{{1,{longest}}})).')) AS window"
    )
    windows_with_sizes = windows.selectExpr(
        "window", f"explode(sequence({MIN_GRAM_LENGTH}, {longest})) AS size"
    )
    gram_counts = (
        windows_with_sizes.where("size <= length(window)")
        .groupBy(expr("left(window, size) AS gram"))
        .count()
    )
    frequent_grams = (
        gram_counts.where(f"count > {max_list}")
        .orderBy(desc("count"), "gram")
        .limit(DICTIONARY_GRAMS)
        .toArrow()
    )
    return GramDictionary(
        dict(
            zip(frequent_grams["gram"].to_pylist(), frequent_grams["count"].to_pylist())
        ),
        longest,
    )


def find_single_edit_pairs(
    words: Snapshot, dictionary: GramDictionary | None = None
) -> Snapshot:
    """Return one ``word, other`` row per pair that differs by one inserted, deleted or substituted code point.

    ``words`` must contain distinct, non-null, non-empty ``word`` rows. The result does not depend on
    ``dictionary``, which is built from the words by default.
    """
    spark = words.df.sparkSession
    n_postings = _POSTINGS_PER_WORD * words.rows

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (dictionary.postings(batch["word"]) for batch in batches)

    with shuffle_partitions_for(spark, n_postings):
        partitioned_words = words.df.select("word").repartition(
            partitions_for(spark, n_postings), "word"
        )
        dictionary = dictionary or build_gram_dictionary(partitioned_words)
        postings = snapshot(
            partitioned_words.mapInArrow(
                build_postings, from_arrow_schema(POSTINGS_SCHEMA)
            )
        )
    with shuffle_partitions_for(spark, _COMPARISONS_PER_POSTING * postings.rows):
        entries = postings.select(
            "list",
            "word AS other",
            "signature AS other_signature",
            "affected AS other_affected",
        )
        candidate_pairs = salted_grid_join(
            postings.where("probe"), entries, "list", POSTINGS_PER_CELL
        ).where(
            "bit_count(signature & ~other_signature) <= affected"
            " AND bit_count(other_signature & ~signature) <= other_affected"
            " AND if(length(word) = length(other), word < other, length(word) + 1 = length(other))"
            f" AND ({_IS_LONG_WORD} OR levenshtein(word, other, 1) = 1)"
        )
        return checkpoint_and_clean_shuffle(
            candidate_pairs.select("word", "other").distinct()
        ).where(f"NOT {_IS_LONG_WORD} OR {_EQUAL_AFTER_ONE_EDIT}")


def _resolve_roots(forms: DataFrame) -> Snapshot:
    """Resolve each ``word, form`` chain to its root by pointer jumping, and return ``word, root``."""
    roots = loop_snapshot(
        forms.selectExpr("word", "form AS root"), n_advanced="count(*)"
    )
    while roots.metrics["n_advanced"]:
        with shuffle_partitions_for(forms.sparkSession, roots.rows):
            next_hops = roots.select("word AS root", "root AS further")
            joined_df = lookup_join(
                roots.df.select("word", "root"), next_hops, "root", "left"
            )
            updated_roots = joined_df.withColumn(
                "root", expr("coalesce(further, root)")
            )
            roots = loop_snapshot(updated_roots, n_advanced="count(further)")
    return roots.select("word", "root")


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Map each word to the more frequent spelling that it is likely a variant of.

    Only the ``word`` column is read, and each row is one occurrence. Null and empty words are ignored,
    as are words with fewer than ``min_length`` code points or ``min_count`` occurrences. Empty input
    produces empty output. Words are never truncated for comparison.

    Returns:
        ``word``, its count ``n``, and ``n_near``, the number of neighbors at edit distance 1. ``form`` and
        ``form_n`` are the most frequent neighbor and its count, with ties broken by ascending code-point
        order. Both are null unless that neighbor is at least ``min_ratio`` times as frequent as the word.
        ``root`` is the last word in the chain of ``form`` links.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or forms could go round in a circle"
        )
    sanitized_df = occurrences.select(to_valid_utf8("word").alias("word"))
    word_counts = sanitized_df.groupBy("word").agg(expr("count(*) AS n"))
    # Tying the length check to the count prevents predicate pushdown, so it runs per word, not per occurrence.
    words = checkpoint_and_clean_shuffle(
        word_counts.where(
            f"if(n >= {min_count}, length(word) >= {max(1, min_length)}, false)"
        )
    )
    pairs = find_single_edit_pairs(words)
    with shuffle_partitions_for(occurrences.sparkSession, 2 * pairs.rows + words.rows):
        neighbors = pairs.df.selectExpr(
            "stack(2, word, other, other, word) AS (word, other)"
        )
        neighbors_with_counts = lookup_join(
            neighbors, words.select("word AS other", "n AS other_n"), "other"
        )
        top_neighbor_sql = "min(if(other IS NULL, NULL, struct(-other_n, other))).other"
        meets_ratio_sql = f"max(other_n) >= {min_ratio} * max(n)"
        by_word = neighbors_with_counts.unionByName(
            words.df, allowMissingColumns=True
        ).groupBy("word")
        word_stats = by_word.agg(
            expr(f"if({meets_ratio_sql}, {top_neighbor_sql}, NULL) AS form"),
            expr("max(n) AS n"),
            expr("count(other) AS n_near"),
            expr(f"if({meets_ratio_sql}, max(other_n), NULL) AS form_n"),
        )
        forms = checkpoint_and_clean_shuffle(word_stats).df
    forms_with_roots = lookup_join(
        forms, _resolve_roots(forms.where("form IS NOT NULL")), "word", "left"
    )
    return forms_with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
