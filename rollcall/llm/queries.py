"""Corpus jobs over a folder of tables, each a function of (spark, root).

``documents`` has (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (clustering, decontamination, language_id, language_model, license_scan, line_dedup, packing,
                          quality_rules, sharding, simhash, suffix_dedup)
from rollcall.llm.columns import unused

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _id_part(parts: int) -> Column:
    """Stable part of a document, by a checksum of its id's decimal digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside ten-word windows of benchmark texts and the items they come from."""
    found = decontamination.find_passages(_table(spark, root, "documents").select("doc_id", "text"),
                                          _table(spark, root, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.items") > 0).alias("contaminated"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, root, "documents").withColumn("held_out", _id_part(4) == 2)
    model = language_id.train(docs.where("not held_out").select("doc_id", "text", "lang"))
    return (docs.select("doc_id", "held_out", language_id.language(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 ids."""
    return _packed(_table(spark, root, "documents"), tokenizer_dir)


def _packed(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(pieces, docs.count() // 4096 + 1)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with others."""
    return suffix_dedup.shared_passages(_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, root, "documents").withColumn("training", _id_part(5) != 1)
    return language_model.scored(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judged(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.MEASURES)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equal numbers of documents, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("same_text"))
    return sharding.balanced_shards(docs, "same_text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_notices(_table(spark, root, "documents"))


def lines_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines of 40 characters and more that five documents share."""
    found = line_dedup.without_shared_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, root: str, k: int = 16, rounds: int = 3) -> DataFrame:
    """Exact k-means clusters of the 64-component embeddings, with each cluster's inertia.

    The first centroids are the vectors whose ids have the smallest SHA-256. An
    inertia beyond 64 bits is null.
    """
    points = clustering.grid_points(_table(spark, root, "embeddings"))
    draw = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    start = [row.point for row in points.orderBy(draw, "point").limit(k).collect()]
    found, centroids = clustering.clustered(points, start, rounds)
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row.cluster: int(row.inertia) for row in sums}

    def held(total: int) -> int | None:
        return total if total < 1 << 63 else None

    clusters = spark.createDataFrame(
        [(c, held(n), held(sum(inertia.values())), ",".join(map(str, centroids[c]))) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))


# Stages of the corpus pipeline: functions of (spark, docs, root)

def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language; fill in missing ``lang`` values."""
    model = language_id.train(docs.select("doc_id", "text", "lang"))
    name = unused(docs, "found")
    lang = F.col(f"{name}.lang")
    found = docs.withColumn(name, language_id.language(docs, model)).where(lang != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", lang)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each long passage in one document only.

    Documents are told apart by id and text, so that ranges found in one text
    never cut another one with the same or no id.
    """
    name = unused(docs, "own_id")
    keyed = docs.withColumnRenamed("doc_id", name).withColumn("doc_id", F.xxhash64(name, "text"))
    cut = suffix_dedup.without_repeats(keyed, suffix_dedup.shared_passages(keyed.select("doc_id", "text")))
    cut = cut.drop("doc_id").withColumnRenamed(name, "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    name = unused(docs, "found")
    found = decontamination.find_passages(docs, _table(spark, root, "benchmark"), into=name)
    return found.where(F.size(f"{name}.items") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return _packed(docs, None)
