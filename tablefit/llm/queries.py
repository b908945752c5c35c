"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm import (
    centroids, decontaminate, html_text, language, near_dedup, packing, prefix_trie, quality_rules, rule_ensemble, secret_scan, sentence_spans,
    token_counts, toxicity,
)
from tablefit.llm.common import held_out, read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every token of every document in a training sequence of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose four-word shingle sets are at least 80 % alike, and keep the first of each group."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle=4, percent=80)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark, and of which items."""
    benchmark = read_table(spark, folder, "benchmark")
    found = decontaminate.benchmark_hits(read_table(spark, folder, "documents"), benchmark, window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "literal")
    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"), digest, listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted outside the evaluation fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    model = language.fit_languages(documents.where("NOT held_out"))
    found = documents.select("doc_id", "held_out", model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def quality_rules_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base rules and by cutoffs certified on the labels."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def _scored(found: DataFrame, cutoff: float) -> DataFrame:
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a rule ensemble fitted on about 20,000 labelled documents outside the evaluation fold."""
    documents, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    sample = rule_ensemble.labelled_sample(documents, labels.where(~held_out("doc_id", 5, 0)), "quality", 20_000)
    model = rule_ensemble.fit_rules(rule_ensemble.with_features(sample))
    return _scored(rule_ensemble.with_features(documents).withColumn("score", model.score("features")), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on about 20,000 labelled documents outside the evaluation fold."""
    documents, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    sample = rule_ensemble.labelled_sample(documents, labels.where(~held_out("doc_id", 5, 0)), "toxic", 20_000)
    return _scored(toxicity.fit_toxicity(sample).score(documents), 0.5)


def passages_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat a passage of an earlier one."""
    return sentence_spans.without_repeated_passages(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extracted_text("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document, and tell which have more than 1024."""
    found = token_counts.token_counts(read_table(spark, folder, "documents"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversations in which each starts with up to five turns of the first conversation of its hundred."""
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return prefix_trie.prefix_trie(read_table(spark, folder, "conversations"), F.col("conv_id") - F.col("conv_id") % 100, head)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of 40 centroids after five rounds, with the distances summed per cluster and over all."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = centroids.cluster_vectors(vectors)
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per centroid
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digests = F.array(*map(F.lit, found.digests())).cast("array<string>")
    joined = found.assigned.join(F.broadcast(inertia), "cluster")
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.get(digests, "cluster").alias("centroid_sha256"))
