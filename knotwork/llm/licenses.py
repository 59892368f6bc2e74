"""Detect the licences declared in documents, without running Python on the executors.

A sparse logistic regression over unigrams and bigrams scores every paragraph without a shuffle. It separates
licence statements from ordinary text and scores each family independently. Only the statements are kept, and
a predicted family is reported only if it is confirmed in one of two ways:

- The document's statements, combined across paragraphs, match a full-text template of that family. A paragraph
  of a matched text is assigned to that family, regardless of any other licences it mentions.
- The paragraph is a notice and contains one of the family's names outside a negated clause.

An unconfirmed statement is labelled ``unknown``, provided that it is a notice or shares enough
shingles with the licence texts.

Only ``doc_id`` and ``text`` are read. Null or empty texts yield no statements, duplicate rows count once,
texts with the same id (including null) form one document, and empty input returns no rows. Each text is
loaded in full, so memory usage scales with the longest one.
"""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.license_features import (
    PARAGRAPH_BREAK,
    nested_literal,
    features,
    create_lookup_table,
    word_in_condition,
    match_family_names,
    evaluate_once,
    split_passages,
    shingle_hashes,
    tokenize_words,
)
from knotwork.llm.license_training import KINDS, LicenseModel
from knotwork.plans.sizing import session_settings
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot

NONE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Minimum number of shingles needed to attribute an excerpt to a specific licence.
MIN_EXCERPT_SHINGLES = 20

# A template that adds less than this fraction of its shingles beyond closer matches is just a related licence.
_MIN_ADDED_SHARE = 0.08

# Minimum count and fraction of shingles that unconfirmed terms must share with all the licence texts combined.
_MIN_LEGAL_SHINGLES, _MIN_LEGAL_SHARE = 5, 0.2

# Unconfirmed paragraphs below _MIN_UNKNOWN_SHARE of a document's licence words are treated as custom wording of
# its other licences. At _WHOLE_LICENSE_WORDS or more, they count as a separate licence that outranks a plain notice.
_MIN_UNKNOWN_SHARE = 0.2
_WHOLE_LICENSE_WORDS = 200

# Inside such a licence, a named licence in a clause of at least this many words is a mention, not a grant.
_CLAUSE_WORDS = 20

# The weights are embedded in the scan's query plan, which adaptive query execution (AQE) would copy and render
# in driver memory after every stage. The scan has no joins, so there is nothing to re-plan.
_SCAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxPlanStringLength": "20000",
}


def _predict_probabilities(model: LicenseModel, outputs: slice) -> Column:
    """Compute the probabilities of the selected ``outputs`` from the ``features`` column.

    Spark map lookups are linear scans, and nested literals are serialized object by object. To avoid both
    costs, the weights are hash-bucketed into short strings of the form ``;feature:weight,weight;feature:...``.
    """
    buckets = [""] * (1 + len(model.weights) // 2)
    for feature, weights in model.weights.items():
        buckets[
            zlib.crc32(feature.encode()) % len(buckets)
        ] += f";{feature}:{','.join(map(str, weights[outputs]))}"
    hash_table = nested_literal(buckets, "array<string>")

    def lookup_weights(feature: Column) -> Column:
        bucket = hash_table[
            (F.crc32(feature.cast("binary")) % len(buckets)).cast("int")
        ]
        return F.substring_index(
            F.split_part(bucket, F.concat(F.lit(";"), feature, F.lit(":")), F.lit(2)),
            ";",
            1,
        )

    def add_weights(acc: Column, weights: Column) -> Column:
        return F.transform(
            acc,
            lambda total, idx: total
            + F.split_part(weights, F.lit(","), idx + 1).cast("double"),
        )

    matched_weights = F.array_remove(F.transform("features", lookup_weights), "")
    logits = F.aggregate(matched_weights, F.lit(model.intercepts[outputs]), add_weights)
    return F.transform(logits, lambda logit: 1 / (1 + F.exp(-logit)))


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs classified as licence statements (probability >= 0.5), without a shuffle.

    Returns:
        ``doc_id``; the zero-based ``paragraph`` index; its ``text``; the ``notice`` and ``terms`` probabilities;
        ``chances``, the probabilities in ``model.families`` order; and ``named``, the families matched by name.
    """
    paragraphs_df = docs.select(
        "doc_id",
        F.posexplode(F.split(to_valid_utf8(), PARAGRAPH_BREAK)).alias(
            "paragraph", "text"
        ),
    )
    passages_df = paragraphs_df.withColumn(
        "text", F.explode(split_passages(F.col("text")))
    )
    tokenized_df = passages_df.withColumn(
        "words", evaluate_once(tokenize_words("text", asserted_only=True))
    )
    in_vocabulary = word_in_condition(
        [feature for feature in model.weights if " " not in feature]
    )
    features_df = tokenized_df.withColumn(
        "features", evaluate_once(features(in_vocabulary))
    ).where("size(features) > 0")
    scored_df = features_df.withColumn(
        "kinds", evaluate_once(_predict_probabilities(model, slice(len(KINDS))))
    )
    return scored_df.where("array_max(kinds) >= 0.5").select(
        "doc_id",
        "paragraph",
        "text",
        *(F.col("kinds")[idx].alias(kind) for idx, kind in enumerate(KINDS)),
        _predict_probabilities(model, slice(len(KINDS), None)).alias("chances"),
        match_family_names(model.names).alias("named"),
    )


def _add_shingles(df: DataFrame) -> DataFrame:
    return df.withColumn("words", evaluate_once(tokenize_words("text"))).withColumn(
        "shingles", evaluate_once(shingle_hashes())
    )


def _build_template_table(spark: SparkSession, model: LicenseModel) -> Snapshot:
    """Return ``template, family, size, shingles``, and the families that each template ``mentions``."""
    rows = [
        (name, family, text)
        for family, family_templates in model.templates.items()
        for name, text in family_templates.items()
    ]
    names, families, texts = zip(*rows)
    shingled_df = _add_shingles(
        create_lookup_table(
            spark, template=names, family=families, text=texts
        ).coalesce(1)
    )
    mentions = match_family_names(model.names).alias("mentions")
    templates_df = shingled_df.select(
        "template", "family", F.size("shingles").alias("size"), "shingles", mentions
    )
    return snapshot(templates_df, n_shingles="sum(size)")


def _match_documents_to_templates(
    hits_df: DataFrame,
    doc_sizes_df: DataFrame,
    templates: Snapshot,
    min_similarity: float,
) -> Snapshot:
    """Score each document's combined statements against every template that shares a shingle with them.

    Related licences overlap heavily, so a template is confirmed only on shingles not covered by closer matches.
    """
    overlaps_df = hits_df.groupBy("doc", "template").agg(
        F.expr("collect_set(shingle) AS shared"),
        F.expr("bool_or(array_contains(foreseen, family)) AS foreseen"),
    )
    candidates_df = lookup_join(
        overlaps_df, templates.select("template", "size"), "template"
    ).join(doc_sizes_df.hint("merge"), "doc")
    scored_df = candidates_df.selectExpr(
        "*",
        f"least(size, greatest(doc_size, {MIN_EXCERPT_SHINGLES})) AS smaller",
        "size(shared) / smaller AS similarity",
        "size(shared) / (size + doc_size) AS closeness",
        f"if(foreseen AND similarity >= {min_similarity}, shared, array()) AS claimed",
    )
    ranked_matches = "sort_array(collect_list(struct(closeness, template, similarity, smaller, claimed)), false)"
    n_new_shingles = (
        "size(array_except(one.claimed, flatten(slice(rated, 1, place).claimed)))"
    )
    is_confirmed = f"size(one.claimed) > 0 AND {n_new_shingles} >= {_MIN_ADDED_SHARE} * one.smaller AS confirmed"
    match_results = f"transform(rated, (one, place) -> struct(one.template, one.similarity, one.closeness, {is_confirmed}))"
    ranked_df = scored_df.groupBy("doc").agg(F.expr(f"{ranked_matches} AS rated"))
    return snapshot(ranked_df.selectExpr("doc", f"inline({match_results})"))


def _match_statements_to_templates(
    statements_df: DataFrame, templates: Snapshot, min_similarity: float
) -> DataFrame:
    """Return ``doc, statement, matches``, listing the templates that share shingles with each statement, best first."""
    postings_df = templates.df.selectExpr(
        "template", "family", "explode(shingles) AS shingle"
    )
    shingles_df = statements_df.selectExpr(
        "doc", "statement", "foreseen", "explode(shingles) AS shingle"
    )
    hits_df = lookup_join(
        shingles_df, Snapshot(postings_df, templates.metrics["n_shingles"]), "shingle"
    )
    doc_sizes_df = shingles_df.groupBy("doc").agg(
        F.expr("count(DISTINCT shingle) AS doc_size")
    )
    overlaps_df = hits_df.groupBy("doc", "statement", "template").agg(
        F.collect_list("shingle").alias("shared")
    )
    scored_df = lookup_join(
        overlaps_df,
        _match_documents_to_templates(hits_df, doc_sizes_df, templates, min_similarity),
        ["doc", "template"],
    )
    enriched_df = lookup_join(
        scored_df,
        templates.select("template", "family", "size", "mentions"),
        "template",
    )
    fields = "size(shared) AS n_shared, closeness, template, family, size, mentions, shared, similarity, confirmed"
    ranked_matches = F.expr(
        f"sort_array(collect_list(struct({fields})), false) AS matches"
    )
    return enriched_df.groupBy("doc", "statement").agg(ranked_matches)


_CONFIRMED_MATCHES = "coalesce(filter(matches, match -> match.confirmed), array())"

# Assign a paragraph to a confirmed template if their overlap, excluding closer matches, covers half of either one.
_CLAIMED_MATCHES = """filter(confirmed, (match, place) ->
    2 * size(array_except(match.shared, flatten(slice(confirmed, 1, place).shared))) >= least(n_shingles, match.size)
)"""

# Ignore names that an assigned template itself mentions, unless the paragraph diverges from that template.
_CITED_FAMILIES = """array_except(
    if(notice >= 0.5, array_intersect(foreseen, named), array()),
    concat(claims.family, flatten(filter(claims, one -> one.n_shared >= 0.8 * least(n_shingles, one.size)).mentions))
)"""

_IS_LEGAL_TEXT = f"""
    size(array_distinct(flatten(matches.shared))) >= greatest({_MIN_LEGAL_SHINGLES}, {_MIN_LEGAL_SHARE} * n_shingles)
"""

_MOST_LIKELY_FAMILY = "families[int(array_position(chances, array_max(chances))) - 1]"

_FINDINGS = f"""if(
    size(claims) + size(cited) > 0,
    concat(
        transform(claims, claim -> struct(claim.family AS predicted, claim.family, claim.template, claim.similarity)),
        transform(cited, name -> struct(name AS predicted, name AS family, string(NULL) AS template, 1D AS similarity))
    ),
    array(struct(
        if(size(foreseen) > 0, {_MOST_LIKELY_FAMILY}, '{UNKNOWN}') AS predicted,
        '{UNKNOWN}' AS family,
        string(NULL) AS template,
        coalesce(array_max(matches.similarity), 0D) AS similarity
    ))
)"""


def extract_license_statements(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per licence family for each paragraph that states a licence.

    Args:
        min_similarity: a template is confirmed if the document's statements contain this fraction of its
            three-word shingles, or if it contains this fraction of theirs, as happens for an excerpt.

    Returns:
        ``doc_id, paragraph, text, n_words``; the ``predicted`` class, with ties broken alphabetically, and its
        classifier ``probability``; ``family``, which is the predicted class if confirmed and otherwise
        ``unknown``; and the confirming ``template`` with its ``similarity``. Matches by name have a null template.
    """
    families = F.lit(model.families)
    classified_df = _add_shingles(
        classify_paragraphs(docs, model).distinct()
    ).withColumns(
        {
            # Wrap the id in a struct to make the join key null-safe.
            "doc": F.struct("doc_id"),
            "statement": F.xxhash64("paragraph", "text"),
            "n_words": F.size("words"),
            "n_shingles": F.size("shingles"),
            "foreseen": F.filter(families, lambda _, idx: F.col("chances")[idx] >= 0.5),
        }
    )
    with session_settings(docs.sparkSession, _SCAN_SETTINGS):
        statements_df = snapshot(classified_df.drop("words")).df
    matches_df = _match_statements_to_templates(
        statements_df, _build_template_table(docs.sparkSession, model), min_similarity
    )
    result_df = statements_df.join(
        matches_df.hint("merge"), ["doc", "statement"], "left"
    ).withColumn("families", families)
    for name, sql_expr in {
        "confirmed": _CONFIRMED_MATCHES,
        "claims": _CLAIMED_MATCHES,
        "cited": _CITED_FAMILIES,
    }.items():
        result_df = result_df.withColumn(name, evaluate_once(F.expr(sql_expr)))
    result_df = result_df.where(
        f"notice >= 0.5 OR size(claims) > 0 OR {_IS_LEGAL_TEXT}"
    )
    family_probability = "coalesce(get(chances, int(array_position(families, predicted)) - 1), 1 - array_max(chances))"
    return result_df.selectExpr("*", f"inline({_FINDINGS})").selectExpr(
        "doc_id",
        "paragraph",
        "text",
        "n_words",
        "predicted",
        f"greatest(notice, terms) * {family_probability} AS probability",
        "family",
        "template",
        "similarity",
    )


# Conditions for dropping a family (``one``) from a document's ``stated`` array, applied in order.
_IS_IGNORED_STATEMENT = (
    f"one.family = '{UNKNOWN}' AND one.n_words < {_MIN_UNKNOWN_SHARE} * aggregate(stated.n_words, 0L, (a, b) -> a + b)",
    f"""one.in_clauses AND exists(stated, other ->
        other.family = '{UNKNOWN}' AND other.weighty AND other.earliness > one.earliness AND other.last > one.last
    )""",
    f"one.family = '{PROPRIETARY}' AND exists(stated, other -> other.family != one.family AND other.last >= one.last)",
)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per ``doc_id``, with its sorted licence ``families`` and their total ``n_statements``.

    ``license`` is the family whose statements have the most words, with ties going to the earliest, or ``none``
    if the document has no statements. ``probability`` and ``paragraph`` describe its most probable statement.
    A short ``unknown`` passage never outranks a confirmed family. A reservation of rights does not count as
    ``proprietary`` if a licence follows it, since many licences start with such a copyright line. Families
    named only within the clauses of an unknown licence are also ignored.
    """
    by_family = extract_license_statements(docs, model, min_similarity).groupBy(
        "doc_id", "family"
    )
    family_stats_df = by_family.agg(F.expr(f"""struct(
                family != '{UNKNOWN}' OR sum(n_words) >= {_WHOLE_LICENSE_WORDS} AS weighty,
                sum(n_words) AS n_words,
                -min(paragraph) AS earliness,
                family,
                max(struct(probability, -paragraph AS earliness)) AS likeliest,
                max(paragraph) AS last,
                count(*) AS n,
                count(template) = 0 AND min(n_words) >= {_CLAUSE_WORDS} AS in_clauses
            ) AS stated"""))
    by_doc = family_stats_df.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    doc_families_df = by_doc.agg(F.collect_list("stated").alias("stated"))
    for ignore_condition in _IS_IGNORED_STATEMENT:
        doc_families_df = doc_families_df.withColumn(
            "stated", F.expr(f"filter(stated, one -> NOT ({ignore_condition}))")
        )
    return doc_families_df.selectExpr(
        "doc_id",
        f"coalesce(array_max(stated).family, '{NONE}') AS license",
        "array_max(stated).likeliest.probability AS probability",
        "-array_max(stated).likeliest.earliness AS paragraph",
        "array_sort(stated.family) AS families",
        "aggregate(stated.n, 0L, (sum, n) -> sum + n) AS n_statements",
    )
