"""Production configurations of the LLM data operators, each exposed as a function of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``, each as
``<name>.parquet``; a plan requires only the tables it reads. Plans report per-row results and replace large outputs
with digests so that runs can be compared. Use the operators directly to get the full texts, spans and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from orderflow.llm.chats import format_chats
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.embedding_duplicates import embedding_components
from orderflow.llm.mixing import Mix, MixConfig, assign_cyclic_weights
from orderflow.llm.near_duplicates import cluster_near_duplicates
from orderflow.llm.quality import QualityModel
from orderflow.llm.repeated_spans import remove_repeated_spans
from orderflow.llm.secrets import (
    MODEL_KIND,
    RULES,
    SecretModel,
    label_findings_with_rules,
)
from orderflow.llm.token_store import TokenStore
from orderflow.llm.toxicity import ToxicityModel
from orderflow.sources.dataset import Dataset
from orderflow.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus size, capped at two epochs, cycling the weights 5, 2, 1 across sources."""
    return Mix.of(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (to scratch space by default) and read back each document's location and checksum."""
    store = TokenStore(
        docs.sparkSession, output_dir or scratch_folder(docs.sparkSession, "tokens")
    )
    store.write(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return store.read(with_ids=False)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents into bit-packed shards, and verify them by reading every id back."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the ids for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *scored.columns[2:]
    )


def secret_findings(
    spark: SparkSession, data_dir: str, reviewed: DataFrame | None = None
) -> DataFrame:
    """Count and locate the credentials in each document, training on rule labels and any ``reviewed`` findings."""
    docs = read_table(spark, data_dir, "documents")
    findings = label_findings_with_rules(docs)
    scanned = SecretModel.fit(
        findings.unionByName(reviewed) if reviewed else findings
    ).scan(docs)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_digest = sha2(
        format_spans(F.filter("spans", lambda span: span.kind != MODEL_KIND)), 256
    ).alias("base_sha256")
    counts = [count_spans(rule.kind) for rule in RULES]
    return scanned.select(
        "doc_id", *counts, rule_digest, format_spans(col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality without labelled data and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs).score(docs)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations with their training spans, dropping any that are a prefix of a longer one."""
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", array_join(spans, ","))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with a cosine similarity of at least 0.9 and keep one per connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating substrings of at least 100 bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words in each document that are covered by a 10-gram shared with a benchmark item."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()
