"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes its input tables in full."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, sha2, when

from knotwork.llm import (
    alignment,
    bpe,
    interpolation,
    jaccard,
    language,
    license_training,
    licenses,
    packing,
    ranked_bpe,
    search,
    spelling,
    toxicity,
    warc,
)
from knotwork.llm.sampling import in_fold
from knotwork.plans.workspace import new_scratch_path
from knotwork.queries.tables import table

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_default_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load ``VOCABULARY_FILE`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(tokenizer_path(VOCABULARY_FILE, directory))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 by inner product for every 100th embedding, with components quantized to 1/1024."""
    finite_df = table(spark, data_dir, "embeddings").where(
        "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )
    vectors = finite_df.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS embedding"
    )
    return search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for every 20th embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return search.approximate_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_stats = warc.write_warc(table(spark, data_dir, "pages"), archive_dir)
    max_record_bytes = write_stats.selectExpr(
        f"greatest(max(max_record_bytes), {warc.MAX_RECORD_BYTES})"
    ).first()[0]
    return warc.read_warc(spark, archive_dir, max_record_bytes=max_record_bytes).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        expr("substring_index(payload_digest, ':', -1) AS payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.JaccardJoin.of(
        table(spark, data_dir, "documents"), n=3, threshold=0.9
    ).components()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    round_trip_df = table(spark, data_dir, "documents").withColumn(
        "coded", bpe.encode_and_decode("text", load_default_vocabulary())
    )
    return round_trip_df.select("doc_id", "coded.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=4)
    model = language.train_language_model(docs.where(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.identify_language("text", model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.family"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment with a checksum of its token ids."""
    segments = packing.pack_documents(
        table(spark, data_dir, "documents"),
        load_default_vocabulary(),
        END_OF_DOCUMENT_ID,
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and count its offending sentences, holding out 20% of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    model = toxicity.train_toxicity_model(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.assess_toxicity("text", model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "size(found.sentences) AS n_offending_sentences",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of the corpus."""
    result = interpolation.score_documents(
        table(spark, data_dir, "documents"), ~in_fold(1, n_folds=5)
    )
    return result.scores.select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(result.training.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    docs = table(spark, data_dir, "documents")
    scan_results = licenses.scan_licenses(
        docs, license_training.train_license_model(docs)
    )
    return scan_results.withColumn("families", array_join("families", ","))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return spelling.group_spellings(
        spelling.extract_word_occurrences(table(spark, data_dir, "documents"))
    )


def ranked_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual BPE ranks, returning its token count and digests."""
    round_trip_col = ranked_bpe.round_trip(
        "text", ranked_bpe.load_ranks(tokenizer_path(RANKS_FILE))
    )
    round_trip_df = table(spark, data_dir, "documents").select(
        "doc_id", round_trip_col.alias("coded")
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links against the whole corpus."""
    alignment_scores = alignment.score_alignments(
        table(spark, data_dir, "documents"),
        alignment.load_tokenizers(
            tokenizer_path(VOCABULARY_FILE), tokenizer_path(PIECE_MODEL_FILE)
        ),
        reduce_groups=lambda groups: when(groups == "", "").otherwise(
            sha2(groups, 256)
        ),
    )
    return alignment_scores.withColumnRenamed("groups", "groups_sha256")
