"""The training corpus, from raw documents to token files, as a list of stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` stores what a stage
returns and hands the stored table to the next one, so a lost executor or a stopped driver costs one
stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartograph.llm import benchmark_overlap, line_quality, near_duplicates, source_mix, token_records
from cartograph.llm.documents import KEY, row_key
from cartograph.plans.common import store, store_in_run
from cartograph.session import run_folder
from cartograph.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line model scores below its threshold."""
    model = line_quality.fit_line_model(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.score_quality(docs, model).where(f"score >= {line_quality.THRESHOLD}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, edited copies included."""
    found = benchmark_overlap.overlapping_rows(docs, read_table(spark, tables_dir, "benchmark"))
    found = store_in_run(spark, found.select(*KEY).distinct(), "benchmark", "found")
    return docs.select("*", *row_key()).join(found, KEY, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source meets its target size."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token records and return their index."""
    return token_records.write_token_records(docs, run_folder(spark, "token-records"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the index of the token files."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
