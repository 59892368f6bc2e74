"""Helper functions for text columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from knotwork.llm.tasks.texts import bounded_slices


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply ``func`` to a text column in batches of about ``batch_bytes``, without splitting any text."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts, batch_bytes):
                yield func(texts[row_slice])

    return arrow_udf(apply_to_batches, return_type)(to_valid_utf8(text))
