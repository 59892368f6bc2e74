"""Language identification in two steps: first the family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed character n-grams of the
whole text. Close relatives so get a machine that looks only for what separates them, and a text is
held against the pairs of one family instead of all pairs of languages. A machine has 64 KB of weights,
and every task gets all of them: about 700 for 150 languages.
"""

import math
from collections.abc import Collection, Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from knotwork.llm.columns import map_text_batches, to_valid_utf8
from knotwork.llm.sampling import sample_per_label
from knotwork.llm.tasks.margins import (
    N_FEATURES,
    Choice,
    LanguageModel,
    fit_svm,
    cluster_by_cosine,
    compute_ngram_profiles,
)
from knotwork.plans.snapshots import snapshot

# ISO 639-1 codes by language family. Other labels are grouped by how their texts look.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_BATCH_BYTES = 1 << 20
_PROFILE_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


def _one_vs_one_splits(
    members: Mapping[str, list[str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield the languages on the two sides of each machine: between the families, then within each."""
    yield from combinations(members.values(), 2)
    for languages in members.values():
        yield from (([first], [second]) for first, second in combinations(languages, 2))


def _infer_language_families(sample: DataFrame, labels: list[str]) -> dict[str, str]:
    """Give labels of no known family one by their mean profiles, named after its members.

    Families of about the cube root of twice the number of labels need the fewest machines.
    """
    if len(labels) < 2:
        return {label: label for label in labels}

    def summed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        features, values = (
            np.concatenate(rows[name].to_numpy()) for name in ("features", "values")
        )
        return pa.table(
            {
                "label": rows["label"][:1],
                "total": [np.bincount(features, values, N_FEATURES).astype("f4")],
            }
        )

    by_label = sample.where(col("label").isin(labels)).groupBy("label")
    totals = (
        by_label.applyInArrow(summed, "label string, total array<float>")
        .toArrow()
        .sort_by("label")
    )
    groups = cluster_by_cosine(
        np.stack(totals["total"].to_numpy()), math.ceil((2 * len(labels)) ** (1 / 3))
    )
    named = [totals["label"].take(group).to_pylist() for group in groups]
    return {label: "+".join(members) for members in named for label in members}


def _fit_svms(sample: DataFrame, duels: list, per_side: int, cost: float) -> np.ndarray:
    """Fit the machines side by side in tasks, and return a column of weights for each."""
    roles = [
        {
            "machine": machine,
            "label": label,
            "sign": sign,
            "quota": max(1, per_side // len(side)),
        }
        for machine, duel in enumerate(duels)
        for sign, side in zip((1, -1), duel)
        for label in side
    ]
    if not roles:
        return np.zeros((N_FEATURES, 0), np.float32)

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("doc_id", "ascending")])
        examples = list(zip(rows["features"].to_numpy(), rows["values"].to_numpy()))
        return pa.table(
            {
                "machine": rows["machine"][:1],
                "weights": [fit_svm(examples, rows["sign"].to_numpy(), cost)],
            }
        )

    cast = sample.join(
        broadcast(sample.sparkSession.createDataFrame(pa.Table.from_pylist(roles))),
        "label",
    )
    n_tasks = min(len(duels), 4 * sample.sparkSession.sparkContext.defaultParallelism)
    taking_part = cast.where("draw < quota").withColumn(
        "machine", col("machine").cast("int")
    )
    by_machine = taking_part.repartitionById(n_tasks, "machine").groupBy("machine")
    fitted = (
        by_machine.applyInArrow(fit, "machine int, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    return np.stack(fitted["weights"].to_numpy(), axis=1)


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    docs_per_language: int = 1000,
    cost: float = 10.0,
) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; other columns are not read.

    Rows with a null or without a letter teach nothing, and a repeated row counts once. An id with two
    labels is an example of both, with its smallest text. A model that saw one language always answers
    with it, and one that saw none, as from an empty table, always answers ``und``.

    Args:
        families: the labels of each family. Any number of others may occur, and are grouped by their profiles.
        docs_per_language: the bound on the training sample. Each side of a machine gets about so
            many whole documents, which the languages of a family share evenly.
        cost: the penalty for a training text on the wrong side of the margin.
    """
    lettered = docs.where(to_valid_utf8().rlike(r"\p{L}"))
    texts = sample_per_label(
        lettered,
        lettered.selectExpr("doc_id", "string(lang) AS label"),
        docs_per_language,
    )
    fields = "features array<int>, values array<float>"
    profile = map_text_batches(
        lambda texts: pa.array(compute_ngram_profiles(texts), _PROFILE_TYPE),
        "text",
        fields,
        _BATCH_BYTES,
    )
    profiled = texts.withColumn("profile", profile)
    sample = snapshot(
        profiled.select("doc_id", "label", "draw", "profile.*"),
        labels="collect_set(label)",
    )

    family_of = {code: family for family, codes in families.items() for code in codes}
    family_of |= _infer_language_families(
        sample.df, sorted(set(sample.metrics["labels"]) - set(family_of))
    )
    members: dict[str, list[str]] = {}
    for family, label in sorted(
        (family_of[label], label) for label in sample.metrics["labels"]
    ):
        members.setdefault(family, []).append(label)
    n_machines = [
        len(names) * (len(names) - 1) // 2 for names in (members, *members.values())
    ]
    weights = _fit_svms(
        sample.df, list(_one_vs_one_splits(members)), docs_per_language, cost
    )
    between, *within = map(
        np.ascontiguousarray, np.split(weights, np.cumsum(n_machines)[:-1], axis=1)
    )
    choices = {
        family: Choice(members[family], columns)
        for family, columns in zip(members, within)
    }
    return LanguageModel(Choice(list(members), between), choices)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return ``struct<family, lang, score>`` for each whole text, without a shuffle.

    ``score`` is a confidence from 0 to 1 that falls with the winner's narrowest margin at either
    step. An exact tie goes to the name that sorts first. A text that is null or has no letter is
    ``und`` with score 0. A text is never cut, so a task's memory follows its longest one.
    """
    return map_text_batches(
        model.predict, text, "family string, lang string, score double", _BATCH_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep, unchanged, the rows whose ``text`` is in one of ``languages``, by default any that was learned."""
    if languages is None:
        languages = [
            name
            for choice in model.languages.values()
            for name in choice.names
            if name != "und"
        ]
    found = identify_language("text", model)
    return docs.where(
        found["lang"].isin(list(languages)) & (found["score"] >= min_score)
    )
