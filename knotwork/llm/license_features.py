"""Column expressions that extract features from license paragraphs, shared by training and scanning.

A paragraph ends at a blank line or at a line break after the end of a sentence, so sentences wrapped
over several lines stay intact. Very long paragraphs are split into passages of whole sentences, so the
surrounding text does not dilute a license statement. Case, punctuation and version numbers are ignored.
"""

import json
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.license_texts import HEDGES

PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

_PASSAGE_CHARACTERS = 1000

# The first-letter lookahead skips the slower checks at most positions.
_HEDGE_PATTERN = rf"(?=[{''.join(sorted({hedge[0] for hedge in HEDGES}))}])(?:(?<![a-z])(?:{'|'.join(HEDGES)})|n['’]t)\b"
_HEDGED_CLAUSE_PATTERN = (
    rf"(?s){_HEDGE_PATTERN}.*?(?=[.,;:!?()]|\b(?:but|except|copyright|spdx)\b|$)"
)


def nested_literal(value: object, schema: str) -> Column:
    """Return a nested literal as a single expression. Spark prints it in full in every query plan description."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def create_lookup_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from ``columns``. Unlike a :func:`nested_literal`, its data is not printed in query plans."""
    return spark.createDataFrame(pa.table(columns))


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so that downstream expressions reuse its result instead of recomputing it."""
    return F.explode(F.array(column))


def split_passages(paragraph: Column) -> Column:
    """Split a long paragraph at the first sentence end after each fixed-length chunk. A short one is one passage."""
    passages = F.regexp_extract_all(
        paragraph, F.lit(rf"(?s).{{1,{_PASSAGE_CHARACTERS}}}+.*?(?:[.!?]\s+|\z)"), 0
    )
    return F.when(
        F.octet_length(paragraph) > 2 * _PASSAGE_CHARACTERS, passages
    ).otherwise(F.array(paragraph))


def tokenize_words(text: Column | str, asserted_only: bool = False) -> Column:
    """Split into lowercase words, normalizing numbers to 0. If ``asserted_only``, replace hedged clauses with ``not``."""
    normalized = F.lower(F.regexp_replace(text, r"[vV]?[0-9]++(?:\.[0-9]++)*+", " 0 "))
    if asserted_only:
        normalized = F.regexp_replace(
            normalized, _HEDGED_CLAUSE_PATTERN.replace(" ", r"\s+"), " not "
        )
    return F.array_remove(
        F.split(
            F.replace(normalized, F.lit("licenc"), F.lit("licens")), r"[^\p{L}0_]+"
        ),
        "",
    )


def word_in_condition(words: Collection[str]) -> str:
    """Return a SQL ``IN`` predicate on ``word`` for use with :func:`features`."""
    return f"word IN ({', '.join(map(repr, sorted({*words, ''})))})"


def features(word_condition: str) -> Column:
    """Return the distinct ``words`` matching ``word_condition`` and their bigrams with adjacent words or boundary markers."""
    prev_word = "coalesce(get(words, place - 1), '^')"
    next_word = "coalesce(get(words, place + 1), '$')"
    ngrams_expr = (
        f"array(word, concat({prev_word}, ' ', word), concat(word, ' ', {next_word}))"
    )
    return F.expr(
        f"array_distinct(flatten(transform(words, (word, place) -> if({word_condition}, {ngrams_expr}, array()))))"
    )


def shingle_hashes() -> Column:
    """Return the distinct hashes of all three-word shingles in ``words``."""
    hash_lambda = "(word, place) -> xxhash64(words[place], words[place + 1], word)"
    return F.expr(
        f"array_distinct(transform(slice(words, 3, size(words)), {hash_lambda}))"
    )


def match_family_names(family_by_name: Mapping[str, str]) -> Column:
    """Return the license families whose names appear in ``words``, preferring the longest of overlapping names."""
    pattern = rf"\b(?:{'|'.join(sorted(family_by_name, key=len, reverse=True))})\b"
    matched_names = F.array_distinct(
        F.regexp_extract_all(F.array_join("words", " "), F.lit(pattern), 0)
    )
    return F.array_distinct(
        F.transform(
            matched_names,
            lambda name: nested_literal(family_by_name, "map<string, string>")[name],
        )
    )
