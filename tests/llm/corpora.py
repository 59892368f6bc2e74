"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests import brute_force

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "42 + 7",
    "Ünï çödé 字 🙂\x00",
    "same words",
    "same words",
    "long " * 60_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "label rank score ids lot role block size count component salt key_hash words grams gram family "
    "paragraph offset vector id shard payload original content whole_row"
).split()


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)``, with extra columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def copy_with_modified_column(data_dir, output_dir, target_table, column, transform):
    """Copy documents and labels to ``output_dir``, applying ``transform(doc_id, value)`` to one column of ``target_table``."""
    for table_name in ("documents", "labels"):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        if table_name == target_table:
            values = pa.array(
                [
                    transform(*row)
                    for row in read_sample_rows(
                        data_dir, target_table, "doc_id", column
                    )
                ],
                table[column].type,
            )
            table = table.set_column(table.column_names.index(column), column, values)
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def fold_of(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_words(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "tu", "re", "sa", "no", "vi", "du", "pe", "go", "ze"),
):
    """Return a list of random synthetic words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def extract_shingles(text, n):
    words = split_words(text)
    return (
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def jaccard_links(texts, n, threshold):
    """Return the shingle intersection and union sizes for each id pair whose Jaccard similarity meets the threshold."""
    shingles = {doc_id: extract_shingles(text, n) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    pairs = {}
    for doc_id in sorted(shingles):
        for other_id, overlap in Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            union = len(shingles[doc_id]) + len(shingles[other_id]) - overlap
            if Fraction(overlap, union) >= Fraction(str(threshold)):
                pairs[other_id, doc_id] = overlap, union
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return pairs


def jaccard_components(texts, n, threshold):
    """Return ``(doc_id, n_shingles, component_id)`` for every document."""
    labels = brute_force.components(
        brute_force.build_adjacency(list(jaccard_links(texts, n, threshold)))
    )
    return [
        (doc_id, len(extract_shingles(text, n)), labels.get(doc_id, doc_id))
        for doc_id, text in texts.items()
    ]
