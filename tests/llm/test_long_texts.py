"""Tests for operators on a synthetic 20 MB document, with the relevant content at the end to catch truncation."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from knotwork.llm import queries, toxicity
from tests.llm.corpora import fold_of, generate_words

# Choose an ID outside the training folds.
LONG_DOC_ID = next(
    doc_id
    for doc_id in range(1000, 2000)
    if fold_of(doc_id, 4) == 2 and fold_of(doc_id, 5) == 0
)
SENTENCES = [" ".join(generate_words(seed, 12)) + ".\n" for seed in range(400)]


@pytest.fixture(scope="module")
def text():
    """Build a long text from sentences labeled non-toxic, followed by the content to detect."""
    suffix = (
        "You blorfhead.\nReleased under the MIT License.\n"
        + "finally " * 25
        + "finaly " * 5
    )
    return "".join(random.Random(0).choices(SENTENCES[1::2], k=280_000)) + suffix


@pytest.fixture(scope="module")
def tables(text, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("long")
    ids = list(range(len(SENTENCES)))
    texts = [
        sentence + "Blorfhead." * (doc_id % 4 == 0)
        for doc_id, sentence in enumerate(SENTENCES)
    ]
    docs = {
        "doc_id": [*ids, LONG_DOC_ID],
        "text": [*texts, text],
        "lang": ["xx"] * (len(ids) + 1),
    }
    pq.write_table(pa.table(docs), table_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [int(doc_id % 4 == 0) for doc_id in ids]}),
        table_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"page_id": [LONG_DOC_ID], "url": ["u"], "html": [text]}),
        table_dir / "pages.parquet",
    )
    return str(table_dir)


@pytest.fixture
def row_of(spark, tables):
    return lambda job: job(spark, tables).where(f"doc_id = {LONG_DOC_ID}").first()


def test_classifiers_do_not_truncate_long_text(text, row_of):
    assert len(text) > 20_000_000
    assert row_of(queries.toxicity_scores)[-2:] == (1, 1)
    assert row_of(queries.language_id).lang_pred == "xx"
    assert row_of(queries.license_scan).families == "mit"


def test_long_clean_text_is_not_flagged_as_toxic(spark, tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_df = docs_df.where(f"doc_id = {LONG_DOC_ID}").selectExpr(
        "replace(text, 'blorfhead') AS text"
    )
    assert (
        toxicity.drop_toxic(
            clean_df, toxicity.train_toxicity_model(docs_df, labels_df)
        ).count()
        == 1
    )


def test_every_word_is_counted(spark, tables, text, row_of):
    words = text.lower().split()
    assert row_of(queries.ngram_jaccard_join).n_shingles == len(
        set(zip(words, words[1:], words[2:]))
    )
    assert row_of(queries.language_model_scores).n_tokens == len(words) + 1
    assert (
        queries.spelling_variants(spark, tables).where("word = 'finaly'").first().form
        == "finally"
    )
