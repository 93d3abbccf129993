"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last return rows
of ``docs`` with the schema unchanged. Results are materialized between stages, so losing an executor recomputes at most
one stage. With a work folder, the same applies when the whole job fails and is restarted. Handling of nulls, empty text
and duplicate rows is documented per stage; empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--work FOLDER]
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.decontamination import drop_contaminated
from orderflow.llm.near_duplicates import drop_near_duplicates
from orderflow.llm.plans import read_table, store_tokens, build_training_mix
from orderflow.llm.quality import QualityModel
from orderflow.llm.stages import StageResults
from orderflow.llm.token_store import TokenStore
from orderflow.session import build_session
from orderflow.sources.dataset import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    return QualityModel.fit(docs).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet each source's target. Documents with no words are dropped."""
    return build_training_mix(docs).documents()


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token shards and read back each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return store_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing shards to ``folder`` and stage checkpoints to ``work_folder``.

    Both default to the session's scratch space. Stages already checkpointed in ``work_folder`` for the same input files
    are skipped. Raises ``FileExistsError`` before any processing if ``folder`` already contains a token store.
    """
    if folder:
        TokenStore(spark, folder).require_unused()
    input_paths = [
        Dataset(spark, sf_dir).path(table) for table in ("documents", "benchmark")
    ]
    results = (
        StageResults.of_inputs(spark, work_folder, input_paths)
        if work_folder
        else StageResults.in_scratch(spark)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = results.result(name, partial(stage, spark, docs, sf_dir))
    return pack_tokens(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and show the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token store")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's documents, so that a stopped job can resume",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)
    token_index_df = run(build_session(), options.input, options.output, options.work)
    token_index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
