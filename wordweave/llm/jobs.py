"""Jobs over a folder of tables: each applies one operation to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    resampling,
    secret_scan,
    sharding,
    token_counts,
    topk_search,
    toxicity,
    whitening,
)
from wordweave.llm.labelled import labelled_texts
from wordweave.session import materialize, read_table

#: Labelled rows that a classifier is fitted on, at most.
LABELLED_ROWS = 12_000
TOXICITY_LABELS = ["low_quality", "toxic"]


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """For every ``every``-th embedding, the ``k`` others with the largest inner products."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", topk_search.quantise("embedding").alias("vector"))
    return topk_search.top_k_search(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def _joined(spans: Column) -> Column:
    kinds = F.array(*(F.lit(rule.kind) for rule in secret_scan.RULES))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the basic kinds'."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rule"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 40, seed: int = 42) -> DataFrame:
    """Shuffle all documents reproducibly into shards of equal row counts."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), shards, seed)


def fit_toxicity(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.ToxicityChain:
    """Fit the toxicity chain on a bounded sample of the labelled documents, which is stored once."""
    docs = docs if docs is not None else read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where("quality is not null and toxic is not null")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.fit_chain(materialize(labelled_texts(docs, labels, LABELLED_ROWS), "labelled-texts"), TOXICITY_LABELS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by the classifier chain."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), fit_toxicity(spark, folder))


def document_token_counts(
    spark: SparkSession, folder: str, max_tokens: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's context of ``max_tokens``."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    return token_counts.count_tokens(read_table(spark, folder, "documents"), path, max_tokens)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, token_ids, decoded)``: every text's token ids and the text they stand for."""
    path = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return bpe.decode_ids(bpe.encode_texts(docs, path), path)


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    return tokenize_documents(read_table(spark, folder, "documents"), tokenizer_dir).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the number of edits between them."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fifth of the documents is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trees = language_id.fit_languages(docs.where(~held_out))
    predicted = language_id.predict_language(docs, trees)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resample_documents(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Draw documents by how much they resemble those labelled as good.

    As large a share is kept as is labelled good.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    labels = labels.where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    flagged = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    weights = resampling.fit_weights(flagged, "good")
    return resampling.resample(docs, weights, 1.0 if share is None else share, seed)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 80% of their five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every document whose text another one with a larger id has too."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """The leading whitened components of every embedding, one row each."""
    table = read_table(spark, folder, "embeddings")
    white = whitening.whiten(table.select("vec_id", whitening.quantise("embedding").alias("vector")), components)
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    return white.select("vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "entry.whitened", "entry.explained", "identity_error"
    )
