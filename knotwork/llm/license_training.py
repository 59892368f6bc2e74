"""Train and calibrate the licence classifier.

The classifier is multi-label, with one logistic regression per output, so a paragraph can belong to several
families. Two outputs give its kind: a ``notice`` grants a licence by name, and ``terms`` are part of a licence text.

The training set consists of template paragraphs, notices generated from licence names, and negative examples.
Its size is independent of the corpus size. Features are extracted with the same Spark expressions as in the scan.
Probabilities are calibrated by cross-fitting: each fold holds out some wordings and some entire
families, whose paragraphs simulate licences from an unknown family.
"""

from __future__ import annotations

import random
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm import license_texts as texts
from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.license_features import (
    PARAGRAPH_BREAK,
    features,
    create_lookup_table,
    word_in_condition,
    match_family_names,
    evaluate_once,
    tokenize_words,
)

NOTICE, TERMS = KINDS = ("notice", "terms")
N_FOLDS = 3

_LICENSING_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|public domain|warrant|redistribut"

# Template passages with fewer words, such as headings, are too generic to train on.
_CLAUSE_WORDS = 10

# Each licence name appears in every notice format. To balance the classes, oversample the handwritten
# sentences and any template with fewer than _SHORT_TEMPLATE_LENGTH characters.
_N_REPEATS = 8
_SHORT_TEMPLATE_LENGTH = 3000

_RATE, _DAMPING = 0.5, 0.1


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier plus the data that confirms its predictions. Size depends only on the licence texts.

    Attributes:
        weights: log-odds coefficients of each unigram or bigram, for the ``KINDS`` followed by the ``families``.
        names: maps each name or phrase that confirms a notice to its family.
        calibration_error: expected calibration error of the ``unknown`` probability, i.e. its mean deviation
            from the observed rate of unknowns among held-out paragraphs in the same probability bin.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    names: dict[str, str]
    templates: texts.Templates
    calibration_error: float


@dataclass(frozen=True, slots=True)
class _Example:
    """A training ``text`` with its positive labels (``outputs``) and the labels masked from the loss (``silent``).

    ``wording`` is the cross-validation group: examples that share it are held out together.
    """

    wording: int
    text: str
    outputs: frozenset[str] = frozenset()
    silent: frozenset[str] = frozenset()
    features: tuple[str, ...] = ()


def _generate_citation_examples(rng: random.Random) -> Iterator[_Example]:
    """Yield licence notices, and sentences that mention a licence without granting it."""
    names = [
        ({family}, name)
        for family, aliases in texts.LICENSE_NAMES.items()
        for name in aliases
    ]
    unknown_names = [(set(), name) for name in texts.OTHER_LICENSE_NAMES]

    def make_notice(
        group_id: int, pattern: str, *citations: tuple[set[str], str]
    ) -> _Example:
        text = pattern.format(
            *(name + rng.choice(texts.VERSION_SUFFIXES) for _, name in citations)
        )
        return _Example(
            group_id,
            text,
            frozenset({NOTICE}).union(*(labels for labels, _ in citations)),
        )

    for group_id, pattern in enumerate(texts.NOTICES):
        placeholders = (
            [(set(), "_")] * 2 if re.search("License(-Identifier)?:", pattern) else []
        )
        yield from (
            make_notice(group_id, pattern, name)
            for name in names + unknown_names + placeholders
        )
    for group_id, pattern in enumerate(texts.HEADINGS):
        yield from (
            make_notice(group_id, pattern, name)
            for name in names
            if re.search("License|Creative|CC BY-", name[1])
        )
    for group_id, pattern in enumerate(texts.DUAL_NOTICES):
        yield from (
            make_notice(group_id, pattern, name, rng.choice(names))
            for name in 2 * names
        )
    for group_id, pattern in enumerate(texts.MENTIONS):
        yield from (
            _Example(group_id, pattern.format(name), frozenset(labels))
            for labels, name in names + unknown_names
        )
    # A bare name among arbitrary words and other names implies its family but not a grant, so mask NOTICE.
    for group_id in range(2 * _N_REPEATS * len(names)):
        families, sampled_names = zip(*rng.sample(names, rng.randint(1, 4)))
        yield _Example(
            group_id,
            f"_ {' _ '.join(sampled_names)} _",
            frozenset().union(*families),
            frozenset({NOTICE}),
        )
    for family, phrases in texts.DECLARATIONS.items():
        declarations = [
            pattern.format(phrase)
            for phrase, patterns in phrases.items()
            for pattern in patterns
        ]
        for group_id, text in enumerate(declarations):
            yield from [
                _Example(group_id, text, frozenset({NOTICE, family}))
            ] * 2 * _N_REPEATS


def _generate_passage_examples(
    templates: texts.Templates, rng: random.Random
) -> Iterator[_Example]:
    """Yield each template paragraph and a random excerpt of it, plus word-shuffled copies as negative examples.

    A paragraph shared by several families is labelled with the family of the shortest template.
    """
    sources_by_paragraph: dict[str, list[tuple[int, str]]] = {}
    for family, family_templates in templates.items():
        for text in family_templates.values():
            for words in map(str.split, re.split(PARAGRAPH_BREAK, text)):
                if len(words) >= _CLAUSE_WORDS:
                    sources_by_paragraph.setdefault(" ".join(words), []).append(
                        (len(text), family)
                    )
    for group_id, (paragraph, sources) in enumerate(sources_by_paragraph.items()):
        (template_length, family), words = min(sources), paragraph.split()
        other_families = frozenset(other for _, other in sources) - {family}
        for _ in range(_N_REPEATS if template_length < _SHORT_TEMPLATE_LENGTH else 1):
            start = rng.randrange(len(words) - _CLAUSE_WORDS + 1)
            for span in (words, words[start : start + _CLAUSE_WORDS]):
                yield _Example(
                    group_id, " ".join(span), frozenset({TERMS, family}), other_families
                )
                yield _Example(group_id, " ".join(rng.sample(span, len(span))))


def _evaluate_on_texts(
    spark: SparkSession, input_texts: Sequence[str], words_expr: Column
) -> list[str]:
    """Tokenize the given built-in texts and evaluate an expression over ``words`` for each, preserving order."""
    texts_df = create_lookup_table(
        spark, place=range(len(input_texts)), text=input_texts
    )
    tokenized_df = texts_df.select(
        "place",
        evaluate_once(tokenize_words("text", asserted_only=True)).alias("words"),
    )
    return [
        value
        for _, value in sorted(
            tokenized_df.select("place", words_expr.alias("value")).collect()
        )
    ]


def _split_csv(joined: str) -> tuple[str, ...]:
    return tuple(map(sys.intern, filter(None, joined.split(","))))


def _build_name_lookup(spark: SparkSession) -> dict[str, str]:
    """Map each licence name and confirming phrase, normalized by the scan's tokenizer, to its family."""
    family_aliases = (*texts.LICENSE_NAMES.items(), *texts.DECLARATIONS.items())
    names, families = zip(
        *((name, family) for family, aliases in family_aliases for name in aliases)
    )
    return dict(
        zip(_evaluate_on_texts(spark, names, F.array_join("words", " ")), families)
    )


def _featurize_examples(
    spark: SparkSession, examples: list[_Example], names: dict[str, str]
) -> Iterator[_Example]:
    array_cols = features(
        f"NOT {word_in_condition(texts.STOP_WORDS)}"
    ), match_family_names(names)
    unique_texts = sorted({example.text for example in examples})
    joined = _evaluate_on_texts(
        spark,
        unique_texts,
        F.concat_ws(";", *(F.array_join(col, ",") for col in array_cols)),
    )
    parsed_by_text = {
        text: tuple(map(_split_csv, value.split(";")))
        for text, value in zip(unique_texts, joined)
    }
    for example in examples:
        text_features, named_families = parsed_by_text[example.text]
        # Mask ambiguous labels: terms may refer to the licences they name, and may also grant their own.
        ambiguous = (
            {
                *named_families,
                *([NOTICE] if example.outputs & {*named_families} else []),
            }
            if TERMS in example.outputs
            else set()
        )
        yield replace(
            example,
            silent=example.silent | (ambiguous - example.outputs),
            features=text_features,
        )


def _sample_background_examples(
    docs: DataFrame, sample_size: int, vocabulary: set[str]
) -> list[_Example]:
    """Sample one line from each of up to ``sample_size`` documents as negative examples.

    Lines about licensing are dropped, and only in-vocabulary features are kept.
    """
    lines_df = docs.select("doc_id", F.split(to_valid_utf8(), "\n").alias("lines"))
    sampled_df = lines_df.selectExpr(
        "xxhash64(doc_id) AS draw",
        "get(lines, pmod(hash(doc_id), size(lines))) AS line",
    )
    background_df = (
        sampled_df.orderBy("draw", "line")
        .limit(sample_size)
        .where(~F.col("line").rlike(_LICENSING_PATTERN))
    )
    tokenized_df = background_df.select(
        evaluate_once(tokenize_words("line", asserted_only=True)).alias("words")
    )
    line_features = features(
        word_in_condition({word for word in vocabulary if " " not in word})
    )
    vocabulary_col = create_lookup_table(
        docs.sparkSession, vocabulary=[sorted(vocabulary)]
    ).scalar()
    known_features = F.array_join(F.array_intersect(vocabulary_col, line_features), ",")
    feature_csvs = sorted(
        row.known
        for row in tokenized_df.select(known_features.alias("known")).collect()
    )
    return [
        _Example(group_id, "", features=_split_csv(csv))
        for group_id, csv in enumerate(feature_csvs)
    ]


def _generate_context_examples(
    examples: list[_Example], names: set[str], rng: random.Random
) -> Iterator[_Example]:
    """Augment a sample of the citations with features from negative examples that contain none of the ``names``."""
    negative_features = [
        row.features
        for row in examples
        if not row.outputs and names.isdisjoint(row.features)
    ]
    for example in examples:
        if example.outputs and TERMS not in example.outputs and rng.random() < 0.3:
            yield replace(
                example, features=example.features + rng.choice(negative_features)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    rows: Sequence[np.ndarray], targets: np.ndarray, n_features: int, epochs: int
) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using AdaGrad (Duchi et al., 2011).

    Each row holds the indices of its active binary features. NaN targets are masked from the loss.
    """
    weights, squared_grads = np.zeros((2, n_features, targets.shape[1]), np.float32)
    label_mask = ~np.isnan(targets)
    targets = np.nan_to_num(targets).astype(np.float32)
    rng = np.random.default_rng(0)
    for row_idx in np.concatenate(
        [rng.permutation(len(rows)) for _ in range(epochs)]
    ).tolist():
        active = rows[row_idx]
        active_weights = weights[rows[row_idx]]
        error = (targets[row_idx] - sigmoid(active_weights.sum(axis=0))) * label_mask[
            row_idx
        ]
        squared_grads[active] = accumulated = squared_grads[active] + error * error
        weights[active] = active_weights + _RATE * error / np.sqrt(
            accumulated + _DAMPING
        )
    return weights


def _fit_platt_scaling(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on a few dense ``inputs`` using Newton's method, with light L2 regularization."""
    weights, step = np.zeros(inputs.shape[1]), np.inf
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(len(weights))
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs) - weights)
        weights += step
    return weights


def _fit_calibrated_classifier(
    rows: list[np.ndarray],
    targets: np.ndarray,
    folds: np.ndarray,
    n_features: int,
    epochs: int,
) -> tuple[np.ndarray, float]:
    """Fit on all rows, calibrate on out-of-fold logits, and return the weights and remaining calibration error."""
    n_kinds, n_outputs = len(KINDS), targets.shape[1]
    held_out_families = (
        np.arange(n_outputs) % N_FOLDS == np.arange(N_FOLDS)[:, None]
    ) & (np.arange(n_outputs) >= n_kinds)
    held_out_rows = (folds[:, None] == np.arange(N_FOLDS)) | (
        (targets == 1) @ held_out_families.T
    )
    fold_targets = [
        np.where(held_out_rows[:, [fold]] | held_out_families[fold], np.nan, targets)
        for fold in range(N_FOLDS)
    ]
    all_weights = fit_logistic(
        rows, np.hstack([*fold_targets, targets]), n_features, epochs
    ).reshape(n_features, -1, n_outputs)
    logits = np.array(
        [all_weights[row, fold].sum(axis=0) for row, fold in zip(rows, folds)]
    )

    weights = all_weights[:, -1].copy()
    for kind in range(n_kinds):
        has_label = ~np.isnan(targets[:, kind])
        weights[:, kind] *= _fit_platt_scaling(
            logits[has_label, kind, None], targets[has_label, kind]
        )

    license_rows = np.flatnonzero((targets[:, :n_kinds] == 1).any(axis=1))
    top_family = n_kinds + np.where(held_out_families[folds], -np.inf, logits)[
        license_rows, n_kinds:
    ].argmax(axis=1)
    inputs = np.column_stack(
        (logits[license_rows, top_family], np.ones(len(top_family)))
    )
    is_correct = targets[license_rows, top_family] != 0
    slope, intercept = _fit_platt_scaling(inputs, is_correct)
    weights[:, n_kinds:] *= slope
    weights[0, n_kinds:] += intercept
    probs = sigmoid(inputs @ (slope, intercept))
    return weights, float(
        np.abs(np.bincount((10 * probs).astype(int), probs - is_correct)).sum()
        / len(is_correct)
    )


def train_license_model(
    docs: DataFrame,
    templates: texts.Templates | None = None,
    background_docs: int = 2000,
    epochs: int = 8,
) -> LicenseModel:
    """Train the licence classifier, sampling background negatives from ``docs`` (``doc_id, text``).

    Null texts are ignored. If ``docs`` is empty, only the built-in negative examples are used. The model is
    independent of row order and partitioning.

    Args:
        templates: full licence texts keyed by family and name, as returned by ``load_templates``. Adding a
            family only requires its text.
        background_docs: maximum number of documents to sample. Each contributes one line as a negative example.
    """
    spark = docs.sparkSession
    rng = random.Random(0)
    templates = templates or texts.load_templates()
    names = _build_name_lookup(spark)
    families = sorted({*names.values(), *templates})
    negatives = [
        _Example(group_id, text) for group_id, text in enumerate(texts.COUNTEREXAMPLES)
    ] * _N_REPEATS
    examples = list(
        _featurize_examples(
            spark,
            [
                *_generate_citation_examples(rng),
                *_generate_passage_examples(templates, rng),
                *negatives,
            ],
            names,
        )
    )
    counts = Counter(
        feature
        for example in examples
        if example.outputs
        for feature in example.features
    )
    vocabulary = {
        feature for feature, count in counts.items() if count > 2 and "_" not in feature
    }
    examples += _sample_background_examples(docs, background_docs, vocabulary)
    examples += list(_generate_context_examples(examples, set(names), rng))

    # Feature 0 is the bias term: it is active in every row, so its weights are the intercepts.
    feature_index = {
        feature: idx for idx, feature in enumerate(sorted(vocabulary), start=1)
    }
    rows = [
        np.array(
            [
                0,
                *sorted(
                    feature_index[feature] for feature in vocabulary & {*row.features}
                ),
            ]
        )
        for row in examples
    ]
    outputs = [*KINDS, *families]
    target_values = (
        np.nan if label in row.silent else label in row.outputs
        for row in examples
        for label in outputs
    )
    targets = np.fromiter(target_values, np.float32).reshape(-1, len(outputs))
    # Train the family outputs only on examples that refer to a licence.
    targets[[not example.outputs for example in examples], len(KINDS) :] = np.nan
    folds = np.array([example.wording % N_FOLDS for example in examples])
    weights, calibration_error = _fit_calibrated_classifier(
        rows, targets, folds, len(feature_index) + 1, epochs
    )
    intercepts, *feature_weights = weights.astype(float).round(2).tolist()
    return LicenseModel(
        families,
        dict(zip(feature_index, feature_weights)),
        intercepts,
        names,
        templates,
        calibration_error,
    )
