"""Pack documents into fixed-length training sequences."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.tasks.differencing import pack_group
from knotwork.llm.tasks.merging import Vocabulary, encode_texts
from knotwork.llm.tasks.texts import ROW_BYTES
from knotwork.plans.sizing import MAX_PARTITIONS

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, window long, offset long, lot int"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
    lot_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack all their token ids into sequences of at most ``capacity`` tokens.

    Documents are hash-partitioned into buckets of about ``lot_bytes`` of text, which mixes sources and
    spreads out duplicate texts. This is the only shuffle. Each bucket is tokenized and then packed using
    Karmarkar-Karp differencing. The result is independent of row order and partitioning.

    Only ``doc_id`` and ``text`` are read. ``end_id`` is appended to every document, so a null or empty text
    yields just that token. Every row is packed, even with a duplicate or null ``doc_id``, and empty input
    returns no rows. Ties between equal-length chunks are broken by id, then text. Each text is tokenized
    in full, so task memory scales with the longest one.

    Args:
        max_padding: maximum fraction of a bucket's token capacity left as padding, unless even the minimum
            number of sequences leaves more. Higher values split fewer documents.

    Returns:
        One row per chunk: ``doc_id``; its ``start`` and ``length`` within the document's ``doc_tokens``;
        its token ``ids`` as little-endian unsigned 32-bit integers; and its ``offset`` in ``sequence_id``.
        Sequence ids are unique but not consecutive.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    texts_df = docs.select(
        expr("bigint(doc_id) AS doc_id"), to_valid_utf8().alias("text")
    )
    n_bytes = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)"
    ).first()[0]
    n_buckets = math.ceil((n_bytes or 1) / lot_bytes)

    def pack_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = encode_texts(bucket["text"].combine_chunks(), vocabulary)
        chunks = pack_group(
            bucket["doc_id"].combine_chunks(), token_ids, end_id, capacity, max_padding
        )
        return chunks.append_column("lot", pa.repeat(key[0], len(chunks)))

    bucketed_df = texts_df.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id, text), {n_buckets})) AS lot"
    )
    packed_df = (
        bucketed_df.repartitionById(min(n_buckets, MAX_PARTITIONS), "lot")
        .groupBy("lot")
        .applyInArrow(pack_bucket, _PIECES_SCHEMA)
    )
    return packed_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "shiftleft(bigint(lot), 32) + window AS sequence_id",
        "offset",
    )


def build_padded_sequences(
    chunks_df: DataFrame, pad_id: int, capacity: int = 2048, spare_powers: bool = False
) -> DataFrame:
    """Concatenate chunks into ``sequence_id, n_tokens, doc_ids, offsets, ids``, padding ``ids`` to ``capacity``.

    ``doc_ids`` and ``offsets`` list the chunks in order, for use in building an attention mask. If
    ``spare_powers`` is set, sequences whose length is a power of two are left unpadded.
    """
    padded_length = (
        f"int(if({spare_powers} AND bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    )
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(expr("sum(length) AS n_tokens"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad({concatenated_ids}, 4 * {padded_length}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        )
    )
