"""Replay archived input for backfills and for running the file-based jobs on stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def split_by_range(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into up to ``n_batches`` roughly equal batches by consecutive ranges of ``column``.

    Each row is in exactly one batch; rows where ``column`` is null go into the first.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, not {n_batches}")
    column_type = df.schema[column].dataType.simpleString()
    fractions = ", ".join(f"{(batch + 1) / n_batches}D" for batch in range(n_batches))
    quantiles = df.selectExpr(
        f"CAST(percentile_approx({column}, array({fractions}), 100) AS array<string>)"
    )
    bounds = list(dict.fromkeys(quantiles.first()[0] or []))[:-1]
    batch_id_expr = " + ".join(
        [
            "0",
            *(
                f"if({column} > CAST('{bound}' AS {column_type}), 1, 0)"
                for bound in bounds
            ),
        ]
    )
    return [df.where(f"{batch_id_expr} = {batch}") for batch in range(len(bounds) + 1)]


def write_lines_to_files(lines: DataFrame, output_dir: str) -> str:
    """Write the ``line`` column of an archive table to text files in ``output_dir`` and return that path."""
    lines.select("line").write.text(output_dir)
    return output_dir


def replay_as_stream(
    df: DataFrame, staging_dir: str, n_batches: int, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``staging_dir`` and stream it back in ``n_batches`` or slightly more micro-batches.

    No shuffle is performed, so row order is not guaranteed.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, not {n_batches}")
    spark = df.sparkSession
    rows_per_file = max(1, math.ceil(df.count() / n_batches))
    df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
        staging_dir
    )
    n_files = len(spark.read.load(staging_dir, file_format, df.schema).inputFiles())
    return spark.readStream.load(
        staging_dir,
        file_format,
        df.schema,
        maxFilesPerTrigger=max(1, n_files // n_batches),
    )
