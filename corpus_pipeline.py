"""From raw documents to token records: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes a Spark session, the output of the previous stage, and the corpus table directory. All but the
last return rows of ``documents`` unchanged, preserving any extra columns regardless of name. Texts are never
truncated, null text is treated as empty, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import find_contamination
from orderlake.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    score_quality,
    read_table,
    tokenize_and_verify,
    plan_training_mix,
)
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.session import get_session, new_workspace, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the co-trained classifier. Rows are scored independently; without labels, all are kept."""
    return (
        score_quality(docs, read_table(spark, sf_dir, "labels"))
        .filter("keep")
        .select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Rows are checked independently."""
    return (
        find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
        .filter("NOT contaminated")
        .select("doc.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix, preserving its id.

    Null is treated as its own source, duplicate rows count separately, and texts with no words are never sampled.
    """
    return plan_training_mix(docs).whole_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one token record per row (duplicates included, null ids last), then read back and summarize the records."""
    return tokenize_and_verify(docs, output or new_workspace(spark, "tokens"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each result as Parquet. Write token records to ``output``, if given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        stage_kwargs = {"output": output} if stage_fn is write_tokens else {}
        docs = stage(stage_fn(spark, docs, sf_dir, **stage_kwargs), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new shared folder for the token records")
    arguments = parser.parse_args()
    print(
        f"{run(get_session(), arguments.tables, arguments.output).count()} records written"
    )
