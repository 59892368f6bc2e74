"""Exact Jaccard similarity join on word n-grams, using vertical partitioning (based on Rong et al., 2017).

All shingles in the corpus are ordered from rare to frequent, and this global order is split into
fragments. Each document's shingle set is thereby divided into segments, each stored once. A pair's
overlap is computed per fragment and then summed.

Prefix filtering limits this to pairs that can still reach the threshold: their first common shingle
must occur early enough in both sets to leave sufficient overlap after it. Frequent words and boilerplate
sort last, so they generate no candidates. Documents that do share early shingles, such as form letters,
are compared in the cells of a salted grid using small sketches of their segments. A cell emits only the
pairs that the sketches cannot rule out. These filters cause no false negatives. Shingles are compared
by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from knotwork.llm.counting import (
    CountedBlocks,
    checkpoint_and_clean_shuffle,
    build_word_blocks,
)
from knotwork.llm.sampling import deduplicate_by_id
from knotwork.llm.tasks.cells import generate_candidate_pairs, rebatch_by_cell
from knotwork.llm.tasks.shingles import ordered_sets, compute_shingle_sets
from knotwork.llm.tasks.words import COUNTED
from knotwork.operators.components import with_component_representatives
from knotwork.plans.sizing import partitions_for
from knotwork.plans.skew import Salting, salt_both_sides, lookup_join
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot, union_all

# Number of postings from each side compared in one cell of a posting list's grid.
POSTINGS_PER_CELL = 4000

# Approximate cost of shuffling one posting, measured in sketch comparisons.
POSTING_COST = 200

# A document in more pairs than this has its segments replicated across several tasks.
PAIRS_PER_COPY = 2000

# Factor by which the number of pivots per posting list grows with each step.
PIVOT_GROWTH = 64

_SKETCH_COLUMNS = ("size", "n_shared", "segment_sizes", "signature")
_ORDERED_SETS_SCHEMA = (
    "doc_id long, size long, n_shared long, fingerprint binary, prefix array<long>, "
    "segments array<struct<fragment: int, grams: array<long>>>, segment_sizes array<int>, signature binary"
)
_CANDIDATES_SCHEMA = (
    "doc_id long, other_id long, component long, other_component long, slack long"
)


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join. Documents with identical shingle sets are represented by the smallest id.

    Attributes:
        members: ``doc_id, n_shingles, representative`` for every document.
        sets: ``doc_id, prefix, segments`` and the sketch columns, for representatives that may have a match.
    """

    threshold: Fraction
    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, n: int = 5, threshold: float = 0.8, band_bits: int = 2
    ) -> JaccardJoin:
        """Prepare a join of documents whose ``n``-word shingle sets have a similarity of at least ``threshold``.

        Only ``doc_id`` and ``text`` are read. Text is split on ASCII whitespace, and A-Z is lowercased.
        A text with fewer than ``n`` words is a single shingle. A text that is null or has no words has
        an empty set and matches nothing. Rows with a null id are ignored, and duplicate ids are
        deduplicated by keeping the smallest text. The threshold is inclusive, and an empty table
        returns no rows. Texts are never split, so task memory scales with the longest text.

        Args:
            band_bits: document frequencies within a fragment differ by up to a factor of ``2**band_bits``.
        """
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        if n < 1 or band_bits < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "n and band_bits must be positive, and threshold above 0 and at most 1"
            )
        blocks = build_word_blocks(
            deduplicate_by_id(docs, "doc_id", "text"), lit(COUNTED)
        )
        counted_blocks = CountedBlocks.of(
            blocks, lambda block: compute_shingle_sets(block, n)[0], keys_per_word=1
        )
        sets_df = checkpoint_and_clean_shuffle(
            counted_blocks.map(
                partial(
                    ordered_sets, n=n, threshold=exact_threshold, band_bits=band_bits
                ),
                _ORDERED_SETS_SCHEMA,
            )
        ).df

        fingerprinted_df = sets_df.where("fingerprint IS NOT NULL")
        representatives = snapshot(
            fingerprinted_df.groupBy("fingerprint").agg(
                expr("min(doc_id) AS representative")
            )
        )
        sizes_df = sets_df.selectExpr("doc_id", "size AS n_shingles", "fingerprint")
        members_df = lookup_join(
            sizes_df.where("fingerprint IS NOT NULL"), representatives, "fingerprint"
        )
        singletons_df = sizes_df.where("fingerprint IS NULL").withColumn(
            "representative", expr("doc_id")
        )
        distinct_sets_df = lookup_join(
            sets_df.where("prefix IS NOT NULL"),
            representatives.select("representative AS doc_id"),
            "doc_id",
        )
        return cls(
            exact_threshold,
            singletons_df.unionByName(members_df).drop("fingerprint"),
            distinct_sets_df.drop("fingerprint"),
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of representatives as ``doc_id, other_id, overlap, similarity``.

        A cluster of near-duplicates has a quadratic number of pairs; ``components`` avoids enumerating them.
        """
        postings = self._postings()
        return self._links(self._candidates(postings, postings))

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labeling each connected component with its smallest id.

        Pairs that are already connected need no verification. Each step therefore compares only a few
        pivots per posting list with the list's other documents, then removes those pivots. The first
        pivot is the most typical document, which connects a cluster of near-duplicates using one pair
        per member. Later pivots come from outside the list's largest component, until no such documents
        remain and all pairs are resolved.
        """
        postings, edges, labels = self._postings(), [], None

        def verify_and_update_labels(candidates: Snapshot) -> Snapshot | None:
            if not (
                candidates.rows
                and (
                    matches := checkpoint_and_clean_shuffle(self._links(candidates))
                ).rows
            ):
                return labels
            edges.append(matches.select("doc_id AS src", "other_id AS dst"))
            return _label_connected_components(edges)

        for step in count():
            if not postings.rows:
                break
            marked_postings = _mark_pivots(
                _relabel_components(postings.df, labels), step
            )
            if not marked_postings.rows:
                break
            candidates = self._candidates(
                Snapshot(
                    marked_postings.df.where("pivot"),
                    marked_postings.metrics["n_pivots"],
                ),
                marked_postings,
            )
            if candidates.rows > marked_postings.rows:
                labels = verify_and_update_labels(_select_best_candidates(candidates))
                candidates = _filter_unconnected_pairs(candidates, labels)
            labels = verify_and_update_labels(candidates)
            postings = Snapshot(
                marked_postings.df.where("pending").select(*postings.df.columns),
                marked_postings.metrics["n_pending"],
            )
        members_df = self.members.selectExpr(
            "doc_id AS member", "n_shingles", "representative AS doc_id"
        )
        labeled_df = _relabel_components(
            members_df.withColumn("component", expr("doc_id")), labels
        )
        return labeled_df.selectExpr(
            "member AS doc_id", "n_shingles", "component AS component_id"
        )

    def _postings(self) -> Snapshot:
        """Build an inverted index of sets and their sketches in which every matching pair shares a posting list.

        A set is indexed under each shingle that could be the first one it shares with a match. ``reach``
        is the size of the largest set that the remaining shingles could still match. Similar sets share
        many posting lists, so lists with the same smallest id are merged into a pool, unless their
        documents differ so much that the pool would cost more than the separate lists.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_grams_df = self.sets.selectExpr(
            "doc_id", "size", "n_shared", "posexplode(prefix) AS (place, gram)"
        )
        reach_expr = f"(n_shared - place) * {numerator + denominator} DIV {numerator} - size AS reach"
        gram_postings_df = loop_snapshot(
            prefix_grams_df.selectExpr("gram", "doc_id", reach_expr)
        ).df
        shared_grams_df = (
            gram_postings_df.groupBy("gram")
            .agg(expr("min(doc_id) AS pool"), expr("count(*) AS n"))
            .where("n > 1")
        )
        shared_postings_df = lookup_join(
            gram_postings_df, snapshot(shared_grams_df), "gram"
        )
        doc_costs_df = shared_postings_df.groupBy("pool", "doc_id").agg(
            expr(f"sum(n + {POSTING_COST}) AS cost")
        )
        pools_df = doc_costs_df.groupBy("pool").agg(
            expr(f"count(*) + {POSTING_COST} > avg(cost) AS wasteful")
        )
        flagged_postings_df = lookup_join(
            shared_postings_df, snapshot(pools_df.where("wasteful")), "pool", "left"
        )
        grouped_postings = flagged_postings_df.groupBy(
            expr("if(wasteful, gram, xxhash64(pool)) AS list"), "doc_id"
        )
        sketches_df = self.sets.selectExpr(
            "doc_id", *_SKETCH_COLUMNS, "doc_id AS component"
        ).hint("merge")
        return loop_snapshot(
            grouped_postings.agg(expr("max(reach) AS reach")).join(
                sketches_df, "doc_id"
            )
        )

    def _candidates(self, pivots: Snapshot, postings: Snapshot) -> Snapshot:
        """Compare each pivot with the postings in its list and return the candidate pairs."""
        threshold = self.threshold
        columns = ("list", "doc_id", "component", "reach", *_SKETCH_COLUMNS)

        def compare_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pairs
                for batch in rebatch_by_cell(batches)
                for pairs in generate_candidate_pairs(batch, threshold)
            )

        left_df, right_df, salt_columns = salt_both_sides(
            pivots.select(*columns),
            postings.select(*columns),
            "list",
            POSTINGS_PER_CELL,
        )
        combined_df = left_df.withColumn("pivot", lit(True)).unionByName(
            right_df.withColumn("pivot", lit(False))
        )
        n_partitions = partitions_for(
            combined_df.sparkSession,
            postings.rows * (POSTING_COST if salt_columns else 1),
        )
        cells_df = combined_df.withColumn(
            "cell", xxhash64("list", *salt_columns)
        ).repartition(n_partitions, "cell")
        return checkpoint_and_clean_shuffle(
            cells_df.sortWithinPartitions("cell")
            .mapInArrow(compare_sketches, _CANDIDATES_SCHEMA)
            .distinct()
        )

    def _links(self, candidates: Snapshot) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        candidate_ids = Snapshot(
            candidates.df.selectExpr("explode(array(doc_id, other_id)) AS doc_id"),
            2 * candidates.rows,
        )
        sets_df = lookup_join(
            self.sets, candidate_ids.distinct("doc_id"), "doc_id", "left_semi"
        )
        segments_df = sets_df.selectExpr("doc_id", "size", "inline(segments)")
        other_segments_df = segments_df.selectExpr(
            "doc_id AS other_id",
            "size AS other_size",
            "fragment",
            "grams AS other_grams",
        )
        joined_df = candidates.df.select("doc_id", "other_id")
        for side_df, join_keys in (
            (segments_df, ["doc_id"]),
            (other_segments_df, ["other_id", "fragment"]),
        ):
            may_be_skewed = candidates.rows > PAIRS_PER_COPY
            salting = (
                Salting.probe(candidates.df.select(join_keys[0]), PAIRS_PER_COPY)
                if may_be_skewed
                else Salting()
            )
            replicated_df = salting.replicate(side_df).hint("merge")
            joined_df = (
                salting.spread(joined_df)
                .join(replicated_df, join_keys + salting.columns)
                .drop(*salting.columns)
            )
        overlaps_df = joined_df.groupBy(
            "doc_id", "other_id", expr("size + other_size AS sizes")
        ).agg(expr("sum(size(array_intersect(grams, other_grams))) AS overlap"))
        numerator, denominator = self.threshold.as_integer_ratio()
        matches_df = overlaps_df.where(
            f"overlap * {denominator} >= (sizes - overlap) * {numerator}"
        )
        return matches_df.selectExpr(
            "doc_id", "other_id", "overlap", "overlap / (sizes - overlap) AS similarity"
        )


def _mark_pivots(postings_df: DataFrame, step: int) -> Snapshot:
    """Keep the postings that could still merge two components, and flag the pivots for this step."""
    component_stats_df = postings_df.groupBy("list", "component").agg(
        expr("count(*) AS n"),
        expr("min(size) AS min_size"),
        expr("max(reach) AS max_reach"),
        expr("max(struct(reach / size AS slack, ~doc_id AS id)) AS typical"),
    )
    list_stats_df = component_stats_df.groupBy("list").agg(
        expr("sum(n) - max(n) AS n_outside"),
        expr("max(struct(n, component)).component AS largest"),
        expr("min(min_size) AS min_size"),
        expr("max(max_reach) AS max_reach"),
        expr("~max(typical).id AS typical"),
    )
    unresolved_df = lookup_join(
        postings_df, loop_snapshot(list_stats_df.where("n_outside > 0")), "list"
    )
    pivot_quota = PIVOT_GROWTH**step
    pivot_condition = f"component != largest AND pmod(xxhash64({step}, doc_id), {2**40}) / {2**40} * n_outside < {pivot_quota}"
    marked_df = unresolved_df.where(
        "size <= max_reach AND min_size <= reach"
    ).selectExpr(
        *postings_df.columns,
        f"{pivot_condition if step else 'doc_id = typical'} AS pivot",
        f"NOT pivot AND n_outside > {pivot_quota} AS pending",
    )
    return loop_snapshot(
        marked_df, n_pivots="count_if(pivot)", n_pending="count_if(pending)"
    )


def _select_best_candidates(candidates: Snapshot) -> Snapshot:
    """Return each component's candidate with the most slack. Verifying these first makes most others redundant."""
    endpoints_df = candidates.df.selectExpr(
        "explode(array(component, other_component)) AS end",
        "slack",
        "doc_id",
        "other_id",
    )
    best_pairs_df = endpoints_df.groupBy("end").agg(
        expr("max(struct(slack, doc_id, other_id)) AS pair")
    )
    return snapshot(best_pairs_df.select("pair.doc_id", "pair.other_id").distinct())


def _filter_unconnected_pairs(
    candidates: Snapshot, labels: Snapshot | None
) -> Snapshot:
    if labels is None:
        return candidates
    left_labeled_df = lookup_join(
        candidates.df.select("doc_id", "other_id"), labels, "doc_id", "left"
    )
    labeled_pairs_df = lookup_join(
        left_labeled_df,
        labels.select("doc_id AS other_id", "label AS other_label"),
        "other_id",
        "left",
    )
    return snapshot(
        labeled_pairs_df.where("(label = other_label) IS NOT TRUE").select(
            "doc_id", "other_id"
        )
    )


def _label_connected_components(edge_batches: list[Snapshot]) -> Snapshot:
    """Return ``doc_id, label`` for each edge endpoint, where ``label`` is the smallest id in its component."""
    edges = Snapshot(
        union_all(batch.df for batch in edge_batches),
        sum(batch.rows for batch in edge_batches),
    )
    vertices_df = snapshot(
        with_component_representatives(
            edges.df.selectExpr("explode(array(src, dst)) AS id").distinct(), edges
        )
    ).df
    component_labels = snapshot(
        vertices_df.groupBy("leader").agg(expr("min(id) AS label"))
    )
    return loop_snapshot(
        lookup_join(vertices_df, component_labels, "leader").selectExpr(
            "id AS doc_id", "label"
        )
    )


def _relabel_components(df: DataFrame, labels: Snapshot | None) -> DataFrame:
    if labels is None:
        return df
    labeled_df = lookup_join(df, labels, "doc_id", "left")
    return labeled_df.withColumn("component", expr("coalesce(label, component)")).drop(
        "label"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest ``doc_id`` in each connected component unchanged.

    Rows with a null id or no words belong to no cluster and are kept, as are all rows of a retained id.
    """
    components_df = JaccardJoin.of(docs, n, threshold).components()
    duplicate_ids = snapshot(
        components_df.where("doc_id != component_id").select("doc_id")
    )
    keyed_df = docs.selectExpr("doc_id", "struct(*) AS whole_row")
    return lookup_join(keyed_df, duplicate_ids, "doc_id", "left_anti").select(
        "whole_row.*"
    )
