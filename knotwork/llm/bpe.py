"""Column functions for byte-level BPE encoding and decoding.

Instead of encoding word by word, each task indexes the positions of every token pair in its texts and
applies each merge rule once, to all occurrences of that pair. No shuffle is needed. The vocabulary is
loaded on the driver and serialized with the tasks, so executors do not need a copy of the file.

Duplicate rows produce duplicate results, and an empty table produces none. Texts are never split, so
task memory scales with the longest text.
"""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from knotwork.llm.columns import map_text_batches
from knotwork.llm.tasks.merging import Vocabulary, decode_ids, encode_texts

# Approximate bytes of text indexed per batch. The index uses about 15 times as much memory.
INDEX_BYTES = 4 << 20

_DECODE_ROWS = 512


def _byte_alphabet() -> dict[str, int]:
    """Map each vocabulary file character to its byte. Unprintable bytes use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(unprintable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalizer, prefix space or affixes"
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a JSON file in the ``tokenizers`` library format."""
    config = json.loads(Path(path).read_bytes())
    _check_supported(config)
    token_ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    tokens = {id_: special for special, id_ in special_tokens.items()}
    tokens |= {
        id_: bytes(map(alphabet.__getitem__, token))
        for token, id_ in token_ids.items()
        if id_ not in tokens
    }
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    merges = np.array(
        [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ],
        np.int32,
    ).reshape(-1, 3)

    ranks = np.arange(len(merges))
    rank_by_token = np.full(max(tokens) + 1, -1)
    rank_by_token[merges[:, 2]] = ranks
    if (rank_by_token[merges[:, 2]] != ranks).any() or (
        rank_by_token[merges[:, :2]].max(axis=1) >= ranks
    ).any():
        raise ValueError(
            "every token must be made by one rule, which comes before the rules that use it"
        )
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(id_, b"") for id_ in range(len(rank_by_token))],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [token_ids[character] for character in sorted(alphabet, key=alphabet.get)],
            np.int32,
        ),
        merges=merges,
        specials=special_tokens,
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as an ``array<int>`` of token ids, without truncation.

    Null or empty text produces no ids. Special tokens are not added, but any that appear literally in
    the text are encoded with their ids. Each row is encoded independently, including duplicates.
    """
    return map_text_batches(
        partial(encode_texts, vocabulary=vocabulary), text, "array<int>", INDEX_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to text, including special tokens.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                yield decode_ids(batch.slice(start, _DECODE_ROWS), vocabulary)

    return arrow_udf(decode_batches, "string")(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return ``struct<ids, decoded>``, like ``encode`` then ``decode`` but using one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids, vocabulary)], ["ids", "decoded"]
        )

    return map_text_batches(
        round_trip, text, "ids array<int>, decoded string", INDEX_BYTES
    )
