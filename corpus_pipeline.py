"""From raw documents to a tokenised training mix, in five stages.

Each stage is a function of (spark, docs, data_dir) that gets all documents its predecessor kept.
All but the last return the columns of ``documents``. ``run`` writes every stage's result as Parquet
in the shared folder of the session and reads it back for the next, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.llm import language, mixing, secret_scan, simhash
from bistro.llm.bpe import ByteLevelBpe
from bistro.llm.queries import tokenizer_file, weights_in_turn
from bistro.session import scratch_path, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the identified language, learned from the labelled documents, and drops
    documents without any: those that are null or have no letter. If no document has a label, no
    language can be told, and all documents stay as they are."""
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs
    identify = language.train(docs)
    return docs.withColumn("lang", identify("text")["lang"]).where(F.col("lang") != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps exactly one row of each group of near duplicates: three-word shingles, fingerprints at most
    two bits apart. It is the one with the smallest id, then the smallest hash of its text; rows
    without an id come last. Rows are numbered and written first, as ids may be missing or repeated."""
    path = scratch_path(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("hash"), "row")
    found = simhash.near_duplicates(rows.select(key.alias("key"), "doc.text"), "key", shingle_words=3, radius=2)
    return rows.join(found.where("component_id.row != key.row").select("key.row"), "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each secret in the text by its kind in brackets; every document stays."""
    return docs.withColumn("text", secret_scan.redact_secrets("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents so that sources come near their share of all words,
    weights 1, 2 and 3 going to the sources in turn."""
    return mixing.repeat_documents(mixing.mix_sources(docs, weights_in_turn)).select([c for c in docs.columns if c != "mix"])


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, exact): token ids per document, and whether they decode to
    the very text. A null text has no tokens and counts as empty."""
    bpe = ByteLevelBpe(spark, tokenizer_file())
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_checked("text").alias("found"))
    return encoded.select("doc_id", "lang", "source", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.exact")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the landed documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
