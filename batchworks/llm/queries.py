"""The operators of this package applied to whole tables, with the settings
that they are run with. Each function takes the session and the folder of the
tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.llm import bpe, language, pii, toxicity
from batchworks.llm.decontaminate import benchmark_matches
from batchworks.llm.licenses import license_notices
from batchworks.llm.sharding import kd_shards
from batchworks.llm.simhash import near_duplicate_groups
from batchworks.llm.suffix_dedup import remove_repeats
from batchworks.llm.top_k import quantized, top_k_neighbours

SHARDS = 40
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the byte-level BPE file, from ``TOKENIZER_DIR`` by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one."""
    vectors = quantized(_table(spark, tables_dir, "embeddings"))
    return top_k_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    decoded from them."""
    file = tokenizer_file()
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    found = remove_repeats(_table(spark, tables_dir, "documents"), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = pii.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(spelled(F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        spelled(F.col("pii")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of near equal bytes."""
    return kd_shards(_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from three quarters of the labels; the rest is held out."""
    return toxicity.train(*toxicity.labelled_sample(docs, labels.where(_fold(4) != 2)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(*language.language_sample(docs.where(_fold(5) != 0)))
    return language.identify_language(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
