"""``tiktoken``-compatible byte-level BPE from a rank file, implemented in recursive SQL.

Each partition opens its own in-memory DuckDB database. The distinct words in its texts are expanded into
one row per token position. A recursive query joins these rows with the merge table, merging each word's
leftmost lowest-rank pair until no merges remain. An ordered aggregation decodes ids back into bytes.

There are no shuffles or writes, so failed tasks are safe to retry. The ranks are serialized with the tasks.
Texts are pre-tokenized with the pattern in :mod:`knotwork.llm.tasks.pieces`. All three column functions
are row-wise: duplicate rows produce duplicate results, empty input produces empty output, and no other
column is read. Texts are never chunked, so a task needs memory of about 30 times its longest text.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.tasks.arrays import binary_array
from knotwork.llm.tasks.contraction import RankCoder, Ranks
from knotwork.llm.tasks.texts import bounded_slices

BATCH_BYTES = 4 << 20


def build_ranks(token_to_rank: Mapping[bytes, int]) -> Ranks:
    """Build the merge table from a token-to-rank mapping, which must include all 256 single-byte tokens."""
    if any(bytes([byte]) not in token_to_rank for byte in range(256)) or len(
        set(token_to_rank.values())
    ) < len(token_to_rank):
        raise ValueError(
            "every single byte needs a rank, and no two tokens may have the same"
        )
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in token_to_rank.items()
        for i in range(1, len(token))
    )
    merges = [
        (token_to_rank[left], token_to_rank[right], rank)
        for left, right, rank in splits
        if left in token_to_rank and right in token_to_rank
    ]
    rank_to_token = {rank: token for token, rank in token_to_rank.items()}
    return Ranks(
        tokens=pa.array(
            [rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [token_to_rank[bytes([byte])] for byte in range(256)], np.int32
        ),
        merges=pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "rank"],
        ),
    )


def load_ranks(path: str | Path) -> Ranks:
    """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return build_ranks({b64decode(token): int(rank) for token, rank in lines})


def encode(text: Column | str, ranks: Ranks) -> Column:
    """Encode each text into an ``array<int>`` of token ids, without truncation.

    Null or empty text produces no ids. There are no special tokens. On a tie, the leftmost pair is merged first.
    """
    return _map_with_coder(RankCoder.encode, text, "array<int>", ranks)


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids into bytes. Null or empty arrays produce no bytes; null and unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(RankCoder(ranks)) as coder:
            yield from map(coder.decode, batches)

    return arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column | str, ranks: Ranks) -> Column:
    """Encode and decode in a single UDF. Returns ``struct<ids, decoded>``, with both fields binary.

    The ids are packed as little-endian uint32, the storage format for training data.
    """

    def encode_and_decode(coder: RankCoder, texts: pa.Array) -> pa.Array:
        ids = coder.encode(texts)
        packed_ids = binary_array(
            ids.values.to_numpy().astype("<u4"),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        return pa.StructArray.from_arrays(
            [packed_ids.cast(pa.binary()), coder.decode(ids)], ["ids", "decoded"]
        )

    return _map_with_coder(encode_and_decode, text, "ids binary, decoded binary", ranks)


def _map_with_coder(
    func: Callable[[RankCoder, pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    ranks: Ranks,
) -> Column:
    """Apply ``func`` to size-bounded batches of texts, reusing one coder per partition."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(RankCoder(ranks)) as coder:
            for texts in batches:
                for row_slice in bounded_slices(texts, BATCH_BYTES):
                    yield func(coder, texts[row_slice])

    return arrow_udf(process_batches, return_type)(to_valid_utf8(text))
