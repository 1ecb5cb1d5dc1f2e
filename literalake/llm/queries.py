"""Ready-to-run corpus jobs: each takes a session and the folder of the tables and returns one row per thing judged."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from literalake.llm import conversation_repair
from literalake.llm import exact_copies as copies
from literalake.llm import packing, personal_data, shards, token_counts, toxicity, vector_codes
from literalake.llm import main_text as pages
from literalake.llm import near_vectors as vectors
from literalake.llm import repeated_passages as repeats
from literalake.llm import sentence_pieces as pieces
from literalake.llm import similar_documents as similar

#: Documents whose id falls on this remainder of :data:`FOLDS` are held out from learning.
HELD_OUT, FOLDS = 0, 5
TOKEN_LIMIT = 512
SHARDS = 24


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts per base kind and all spans, to plan or audit redaction."""
    found = personal_data.find(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["base"])
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from the labels that are not held out."""
    return toxicity.fit(docs, labels.where(_fold() != HELD_OUT))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with its worst sentence; held-out rows measure the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = toxicity.score(docs, toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (_fold() == HELD_OUT).alias("held_out"), "score", predicted, "worst", "worst_score", "worst_text")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens: where each piece went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=False)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    return copies.copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    counted = token_counts.count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate documents as components of an exact similarity join on word n-grams."""
    return similar.similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one already has in passages of 50 bytes or more, and a digest of the rest."""
    found = repeats.remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and the vector that stays for each."""
    return vectors.near_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other furniture."""
    found = pages.main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again: token count and digest of the restored text."""
    model = Path(tokenizer_path("piece_bpe_32k.model")).read_bytes()
    restored = pieces.decode(pieces.encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model)
    return restored.select("doc_id", "n_tokens", F.sha2("text", 256).alias("decoded_sha256"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, the cheapest edits that mend its turns, and a digest of the mended text."""
    repaired = conversation_repair.repair(turns)
    digests = conversation_repair.transcript_digests(repaired.turns).select(F.col("conv_id").alias("of"), "sha256")
    mended = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return repaired.report.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(*repaired.report.columns, mended)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document among 24 equal ones, its place there, and the shard it would have among 25."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shards.assign(docs, [1.0] * SHARDS, grown=[1.0] * (SHARDS + 1)).withColumn("law", F.lit("key"))


def compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as a code of 16 codebook entries, with its error and that of its label."""
    codes = vector_codes.compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    rows = vector_codes.with_label_error(codes.rows.withColumnRenamed("id", "vec_id"))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))
