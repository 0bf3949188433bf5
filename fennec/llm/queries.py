"""The corpus operators over whole tables, with production settings.

Each function takes the session and the folder of the tables and returns one row
per document (or per query and neighbour), with digests in place of long texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm import personal_data
from fennec.llm.centroid_clustering import cluster_vectors
from fennec.llm.common import read_table, remainder, run_folder, stored, text_or_empty
from fennec.llm.decontamination import find_benchmark_passages
from fennec.llm.mixing import cycled_weights, mix_sources
from fennec.llm.near_duplicates import near_duplicate_classes
from fennec.llm.quality import fit_quality, score_quality
from fennec.llm.repeated_passages import shortened_texts, text_key
from fennec.llm.simhash import link_fingerprints, simhash
from fennec.llm.token_counts import count_tokens
from fennec.llm.token_files import read_token_files, write_token_files
from fennec.llm.toxicity import fit_toxicity, toxicity
from fennec.llm.vector_search import nearest_vectors


def _labelled(spark: SparkSession, tables_dir: str, label: str, rows: Column) -> DataFrame:
    """Texts and labels of the labelled documents that ``rows`` selects."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", label).where(rows & F.col(label).isNotNull()).dropDuplicates(["doc_id"])
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id").select("text", label)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of fitting."""
    held_out = remainder("doc_id", 3) == 1
    model = fit_quality(_labelled(spark, tables_dir, "quality", ~held_out))
    scored = score_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model, output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of fitting."""
    held_out = remainder("doc_id", 5) == 0
    model = fit_toxicity(_labelled(spark, tables_dir, "toxic", ~held_out))
    scored = read_table(spark, tables_dir, "documents").select("doc_id", toxicity("text", model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 8 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id", "class_size")


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id that it reaches
    through fingerprints that differ in at most two bits."""
    prints = read_table(spark, tables_dir, "documents").select("doc_id", simhash("text").alias("fingerprint"))
    linked = link_fingerprints(stored(prints, run_folder(spark, "fingerprints"), "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3, 1, ... takes of every
    document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("hit_items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that passages of 400 repeated bytes take away.

    Only texts that lose something are cut; digests of the others come from the
    table itself, so that their texts are not moved."""
    docs = read_table(spark, tables_dir, "documents")
    cut = shortened_texts(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    whole = text_or_empty("text")
    docs = docs.select("doc_id", text_key("text").alias("text_key"), F.octet_length(whole).cast("long").alias("n_bytes"), F.sha2(whole.cast("binary"), 256).alias("whole_sha256"))
    found = docs.join(cut, "text_key", "left")
    return found.select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256")
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    path = f"{run_folder(spark, 'token-files')}/shards"
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _spans_of_kind(kind: int) -> Column:
    return F.size(F.filter("pii_spans", lambda span: span["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, by pattern and by disclosure."""
    names = F.array(*[F.lit(kind) for kind in (*personal_data.KINDS, "term")])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"].cast("int")], s["start"], s["end"])), ",")

    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["kind"] < len(personal_data.KINDS))
    counts = [_spans_of_kind(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))
