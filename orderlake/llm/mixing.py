"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is repeated as needed to reach the source's target
and split into fixed-size blocks. Slots in the mix follow the van der Corput sequence: each slot's point falls in one
source's interval of the cumulative weights, and the slot's rank within that source selects a block. Any run of
consecutive slots, however short, therefore contains the sources in approximately their target proportions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.texts import document_key, replicate_documents, text_or_empty
from orderlake.operators.joins import broadcast_if_small, lookup_join
from orderlake.operators.ordered import with_running_totals
from orderlake.session import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POINTS_PER_CELL = 1024
# A prime larger than any block count, so that multiplying by it modulo the count permutes the blocks.
_BLOCK_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Sizes are in words, and none of the DataFrames contain text.

    - ``sources``: ``source``, ``source_size``, ``target``, and the number of ``blocks``
    - ``documents``: ``key`` (including the ``doc_id``), ``source``, ``size``, and ``offset`` in the source's stream
    - ``pieces``: word ranges to read, in ``slot`` then ``position`` order: ``n_words`` starting at ``first_word``
      of the document identified by ``doc_id``, ``source`` and ``offset``. Slot numbers are not contiguous.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's size and target, and its number of words ``taken`` across epochs."""
        word_counts_df = self.pieces.groupBy("source", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = lookup_join(
            self.documents,
            word_counts_df,
            ["source", "offset"],
            where=F.col("size") > 0,
        ).fillna({"taken": 0})
        return lookup_join(
            usage_df, self.sources.select("source", "source_size", "target"), ["source"]
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows unchanged, each replicated as many times as it is sampled (possibly zero).

        The document truncated at a source's target is counted if at least half of it is sampled.
        """
        n_copies = F.round(F.try_divide("taken", "size"))
        copies_df = (
            self.usage()
            .groupBy("key")
            .agg(F.sum(n_copies).alias("copies"))
            .filter("copies > 0")
        )
        return replicate_documents(docs, document_key("source"), copies_df)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``scale`` times the word count of ``docs`` across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to other sources.
    Targets are met to the nearest word, since a source's last block may be partial. The mix is deterministic for a
    given seed, regardless of partitioning.

    Texts are counted in full and may span blocks; null and empty texts have size 0 and are never sampled. A null source
    is treated like any other, and sources without a positive weight are not sampled. Rows with null or duplicate ids
    are treated as separate documents. Other columns are ignored, and empty input returns an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes_df = stage(
        docs.select(
            document_key("source").alias("key"), "source", word_count.alias("size")
        ),
        "mix-sizes",
    )
    sources = broadcast_if_small(
        _with_blocks(
            _compute_source_targets(doc_sizes_df, weights, scale, max_epochs),
            block_words,
        )
    )

    shuffle_order = [F.xxhash64(F.lit(seed), "key"), "key"]
    streams_df = with_running_totals(
        doc_sizes_df, ["source"], shuffle_order, {"size": F.col("size")}
    )
    documents = stage(
        streams_df.selectExpr("key", "source", "size", "running_size - size AS offset"),
        "mix-streams",
    )

    blocks_df = _split_into_blocks(
        lookup_join(documents.filter("size > 0"), sources, ["source"]),
        max_epochs,
        block_words,
    )
    return MixPlan(
        sources,
        documents,
        lookup_join(
            blocks_df, _schedule_blocks(sources, seed), ["source", "block"], "inner"
        ),
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: all sources get the same level of words per unit weight, up to their caps.

    Sources saturate in order of cap per unit weight. Assuming too few or too many saturated sources underestimates the
    level, so the true level is the maximum of those estimates.
    """
    positive_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = lookup_join(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights_df,
        ["source"],
    )
    cap = max_epochs * F.col("source_size")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        (cap / F.col("weight")).asc_nulls_last(), "source"
    )
    saturated_words = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level_estimate = (
        scale * F.sum("source_size").over(global_window) - saturated_words
    ) / remaining_weight
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    target = F.least(cap, uncapped_target).alias("target")
    return sources.withColumn("level", level_estimate).select(
        "source", "source_size", target
    )


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded word ``quota``, its number of ``blocks``, and the ``first_point`` of its interval."""
    quotas_df = sources.withColumn("quota", F.round("target").cast("long"))
    quotas_df = quotas_df.withColumn(
        "blocks", F.expr(f"(quota + {block_words} - 1) DIV {block_words}")
    )
    return quotas_df.withColumn(
        "first_point", F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks")
    )


def _split_into_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents at the ``block`` boundaries of their source's stream, returning one row per piece."""
    return (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .withColumn("end", F.expr("least(start + size, quota)"))
        .filter("start < end")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
        .withColumn("position", F.expr(f"greatest(start, block * {block_words})"))
        .withColumn(
            "n_words", F.expr(f"least(end, (block + 1) * {block_words}) - position")
        )
        .selectExpr(
            "source",
            "block",
            "position",
            "key.doc_id",
            "offset",
            "position - start AS first_word",
            "n_words",
        )
    )


def _schedule_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every ``source``.

    The first 2^k points of the sequence, scaled by 2^k, are a permutation of the integers below 2^k. An interval as
    long as a source's block count therefore receives exactly that many slots. Points past the last interval are unused.
    """
    n_bits = max(1, ((sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length())
    slots_df = (
        sources.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", _van_der_corput("slot", n_bits))
    )
    cells_expr = f"sequence(first_point DIV {_POINTS_PER_CELL}, (first_point + blocks - 1) DIV {_POINTS_PER_CELL})"
    intervals_df = sources.filter("blocks > 0").selectExpr(
        "source", "blocks", "first_point", f"explode({cells_expr}) AS cell"
    )
    assigned_df = (
        slots_df.withColumn("cell", F.expr(f"point DIV {_POINTS_PER_CELL}"))
        .join(stage(intervals_df, "mix-stretches"), "cell")
        .filter("first_point <= point AND point < first_point + blocks")
        .select("slot", "source", "blocks")
    )
    ranked_df = with_running_totals(
        assigned_df, ["source"], ["slot"], {"rank": F.lit(1)}
    )
    strided_rank = F.col("running_rank").cast(
        "decimal(18)"
    ) * _BLOCK_STRIDE + F.xxhash64(F.lit(seed), "source")
    return ranked_df.select(
        "slot", "source", F.pmod(strided_rank, "blocks").cast("long").alias("block")
    )


def _van_der_corput(slot_col: str, n_bits: int) -> Column:
    """Return the bit-reversed slot number."""
    return F.conv(F.reverse(F.lpad(F.bin(slot_col), n_bits, "0")), 2, 10).cast("long")
