"""The operators applied to landed tables: each function takes a session and the folder that holds
``<table>.parquet`` and returns its result for the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.llm import chat, divergence, language, mixing, neighbours, passages, personal_data, repeated_bytes, secret_scan, simhash, top_k
from bistro.llm.bpe import ByteLevelBpe
from bistro.operators.ranking import rank_first
from bistro.session import table_path

TOKENIZER = "byte_bpe_50k.json"


def _landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, counted and digested, with a digest of the text decoded from them."""
    bpe = ByteLevelBpe(spark, tokenizer_file())
    docs = _landed(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the three quarters that aren't held out."""
    docs = _landed(spark, data_dir, "documents")
    identify = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document linked to it by near-equal fingerprints."""
    found = simhash.near_duplicates(_landed(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def digest_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the three basic kinds, and all spans."""
    docs = _landed(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return docs.select(
        "doc_id",
        *(count_spans(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(digest_spans(F.filter("found", lambda s: s.kind.isin(kinds))), 256).alias("base_sha256"),
        digest_spans(F.col("found")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the four basic kinds, and all spans."""
    found = personal_data.personal_data(_landed(spark, data_dir, "documents"))
    kinds = [kind.name for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id",
        *(count_spans(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(digest_spans(F.filter("spans", lambda s: s.kind.isin(kinds))), 256).alias("base_sha256"),
        digest_spans(F.col("spans")).alias("spans"),
    )


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in order of their names, null last."""
    return rank_first(sources, ["source"]).withColumn("weight", (F.col("rank") - 1) % 3 + 1).drop("rank")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = _landed(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, weights_in_turn).select("doc_id", "mix.*")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one contains from its beginning, as training text."""
    return chat.format_conversations(_landed(spark, data_dir, "conversations"))


def _fiftieth(vectors: DataFrame) -> DataFrame:
    return vectors.where("vec_id % 50 = 0")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, searched with a forest."""
    vectors = _landed(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = neighbours.nearest_neighbours(_fiftieth(vectors), vectors, 5, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, components scaled to whole 256ths."""
    vectors = _landed(spark, data_dir, "embeddings").where(top_k.usable("embedding"))
    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("scaled"))
    return top_k.exact_top_k(_fiftieth(scaled), scaled, 5, "vec_id", "scaled").withColumnRenamed("id", "vec_id")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 35 words that occur elsewhere too, and a digest of the rest."""
    found = passages.remove_repeated_passages(_landed(spark, data_dir, "documents"), window_words=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, two by two, and each one's typical terms."""
    return divergence.source_divergence(_landed(spark, data_dir, "documents"))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(_landed(spark, data_dir, "documents"), least_bytes=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
