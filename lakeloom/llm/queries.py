"""The operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``
and its neighbours, works on whole tables and returns one row per document,
piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    language_id,
    line_templates,
    packing,
    piece_codec,
    quality_rules,
    repeated_bytes,
    repeated_words,
    reversed_search,
    secret_scan,
    shingle_join,
    toxicity,
    vector_search,
)
from lakeloom.llm.tables import read_table, stored


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.round_trip(documents, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces", batch_bytes=4 << 20))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of every document and the verdict of the full policy."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.drop("text").select(
        "*", (~quality_rules.passes("length_and_repetition")).alias("base_failed"),
        quality_rules.passes("full").alias("kept"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known forms, all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(documents, secret_scan.train(documents)).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("random"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model trained on labelled documents outside the held-out fifth."""
    labels = labels.where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(stored(toxicity.labelled_sample(documents, labels), "labelled"))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = stored(vector_search.scaled(read_table(spark, tables_dir, "embeddings")), "vectors")
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_templates(documents)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier in the corpus."""
    rows = repeated_words.remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    return shingle_join.similar_groups(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without strings of 400 bytes or more that also stand elsewhere."""
    rows = repeated_bytes.remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train(language_id.labelled_sample(documents.where(~held_out)))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_of_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reversed_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
