"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: toxicity filtering, language filtering, near-duplicate removal, then
tokenization and packing. Each stage is materialized as Parquet before the next one reads it, so
losing an executor only requires recomputing part of the current stage.

Every stage processes full texts of any length and returns an empty table for empty input. The filtering
stages return rows unchanged, including extra columns, and keep or drop duplicate rows together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from knotwork.llm import jaccard, language, packing, toxicity
from knotwork.llm.queries import END_OF_DOCUMENT_ID, load_default_vocabulary
from knotwork.queries.tables import materialize_table, table
from knotwork.session import build_session

# Documents are dropped if the probability of their most likely language is below this threshold.
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept. If no label is toxic, all rows are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, table(spark, sf_dir, "labels"))
    )


def keep_recognized_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus languages, including those with no letters.

    The threshold is inclusive. If no document has a ``lang`` label to train on, all rows are kept.
    """
    model = language.train_language_model(docs)
    return (
        language.filter_by_language(docs, model, min_score=MIN_LANGUAGE_SCORE)
        if model.languages
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, keeping the smallest id per group.

    The 0.8 threshold is inclusive. Rows with a null id or no words are kept, as are all rows of a retained id.
    """
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their ids.

    A null or empty text yields only the end-of-document token, a long text spans multiple sequences,
    and duplicate rows are packed separately.
    """
    return packing.pack_documents(docs, load_default_vocabulary(), END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_recognized_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the final stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and labels tables"
    )
    parser.add_argument(
        "output_path", help="a new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    segments = run(build_session(), args.data_dir)
    packing.build_padded_sequences(
        segments, pad_id=END_OF_DOCUMENT_ID, spare_powers=True
    ).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
