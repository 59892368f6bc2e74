"""Row selection: deterministic folds, bounded training samples, and deduplication by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from knotwork.llm.columns import to_valid_utf8
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, based on the CRC-32 of ``doc_id`` cast to a string."""
    return expr(f"crc32(string(doc_id)) % {n_folds} = {fold}")


def sample_per_label(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Return a stratified sample of about ``sample_size`` documents per label, as ``doc_id, label, draw, text``.

    ``labels`` holds ``doc_id, label`` for rows of ``docs`` that have a text. Label rows with nulls are
    dropped and duplicates count once. ``draw`` is the hash of ``doc_id`` modulo the label's count, and a
    document is selected if it is below ``sample_size``, so labels with at most that many documents are kept
    in full. No label is collected into a single task, and only the selected texts are shuffled.
    """
    valid_labels = snapshot(labels.dropna().distinct()).df
    labels_with_counts = lookup_join(
        valid_labels, snapshot(valid_labels.groupBy("label").count()), "label"
    )
    sampled_ids = labels_with_counts.selectExpr(
        "doc_id", "label", "pmod(xxhash64(doc_id), count) AS draw"
    ).where(f"draw < {sample_size}")
    grouped_texts = lookup_join(
        docs.select("doc_id", "text"), snapshot(sampled_ids), "doc_id"
    ).groupBy("doc_id", "label", "draw")
    return grouped_texts.agg(to_valid_utf8(expr("min(text)")).alias("text"))


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return one row per non-null id with its minimum value. Values are shuffled only for duplicate ids."""
    valid_df = df.select(id_col, value_col).where(f"{id_col} IS NOT NULL")
    duplicate_ids = snapshot(
        valid_df.groupBy(id_col).count().where("count > 1").select(id_col)
    )
    if not duplicate_ids.rows:
        return valid_df
    deduplicated_df = (
        lookup_join(valid_df, duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(expr(f"min({value_col}) AS {value_col}"))
    )
    return lookup_join(valid_df, duplicate_ids, id_col, "left_anti").unionByName(
        deduplicated_df
    )
