"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.cotraining import co_train
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.exact_dedup import find_exact_duplicates
from orderlake.llm.main_text import with_main_text
from orderlake.llm.mixing import MixPlan, plan_mix
from orderlake.llm.ppm import train_ppm
from orderlake.llm.scoring import score_documents
from orderlake.llm.secret_scan import BASE_RULES, BlobLedger
from orderlake.llm.simhash import find_near_duplicate_groups
from orderlake.llm.suffix_index import SuffixIndex
from orderlake.llm.token_records import TokenRecords
from orderlake.llm.unigram import train_unigram
from orderlake.session import new_workspace

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 200
INDEX_BATCHES = 4
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag, quality probability (overall and per view) and toxicity probability."""
    return score_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ).selectExpr(
        "doc.doc_id",
        "keep",
        "quality.score AS quality_score",
        "quality.text_score",
        "quality.page_score",
        "toxic.score AS toxic_score",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings."""
    scan_results = BlobLedger(spark, new_workspace(spark, "blob-ledger")).scan(
        read_table(spark, sf_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scan_results.select(
        "place.doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the largest id in its exact-duplicate group and the size of that group."""
    groups = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = with_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_record_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, then read back each record's offset, length and checksum."""
    return tokenize_and_verify(
        read_table(spark, sf_dir, "documents"), new_workspace(spark, "tokens")
    )


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and return removal counts and a digest of each remaining text."""
    index = SuffixIndex(spark, new_workspace(spark, "suffix-index"), MIN_REPEAT_BYTES)
    index.add(read_table(spark, sf_dir, "documents"), INDEX_BATCHES)
    return index.deduplicated().select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    usage = plan_training_mix(read_table(spark, sf_dir, "documents")).usage()
    return usage.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a unigram baseline, holding out 1/7 of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    models = {
        "base": train_unigram(docs.filter(~is_held_out)),
        "ppm": train_ppm(docs.filter(~is_held_out)),
    }
    train_tokens = models["base"].counts.agg(F.sum("count")).first()[0] or 0
    return score_documents(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("base.n_events").alias("n_tokens"),
        "base.n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("base.log10p").alias("base_score"),
        F.col("ppm.log10p").alias("score"),
        F.expr("-ppm.log10p / log10(2) / ppm.n_events AS bits_per_byte"),
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Co-train on ``docs`` and score them. ``keep`` is true unless a document is likely low quality or toxic."""
    scored = co_train(docs, labels, targets=("quality", "toxic")).score(docs)
    return scored.withColumn(
        "keep", F.expr("quality.score >= 0.5 AND toxic.score <= 0.5")
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 150% of the word count of ``docs``, with at most two epochs per source."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return plan_mix(
        docs,
        docs.select("source").distinct().withColumn("weight", weight),
        MIX_SCALE,
        MAX_EPOCHS,
    )


def tokenize_and_verify(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token records under ``path``, then read back each record's id, offset, length and checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    records = TokenRecords(docs.sparkSession, path)
    records.write(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return records.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
