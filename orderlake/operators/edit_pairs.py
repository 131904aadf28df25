"""Find text pairs at edit distance one without an all-pairs comparison within each block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SEGMENTS = 512


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` whose texts differ by inserting, deleting or replacing one code point.

    ``texts`` must have a unique ``id`` and distinct, non-empty ``text`` values within each ``block``. Only texts
    in the same block are paired. The input is scanned several times.

    If the shorter text of a pair is split into segments, the edit falls in one segment and both texts share the
    prefix and suffix around it. Texts are therefore joined on a hash of everything except one segment. A segment is
    one character, except in long texts where that would take quadratic time. All candidate pairs are verified.
    """
    full_length_signatures = _build_signatures(texts, shorter_by=0)
    all_signatures = full_length_signatures.union(
        _build_signatures(texts, shorter_by=1)
    )
    # Force a sort-merge join: Spark's size estimate ignores the signatures per text and could trigger a broadcast.
    candidates = (
        full_length_signatures.toDF("a", "signature")
        .hint("merge")
        .join(all_signatures.toDF("b", "signature"), "signature")
        .filter("a <> b")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b")
        .distinct()
    )
    texts_by_id = texts.select("id", "text")
    return (
        candidates.join(texts_by_id.toDF("id_a", "text_a"), "id_a")
        .join(texts_by_id.toDF("id_b", "text_b"), "id_b")
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select("id_a", "id_b")
    )


def _build_signatures(texts: DataFrame, shorter_by: int) -> DataFrame:
    return (
        texts.withColumn("span", F.length("text").cast("long") - shorter_by)
        .filter("span > 0")
        .withColumn("segments", F.least("span", F.lit(MAX_SEGMENTS)))
        .withColumn("segment", F.expr("explode(sequence(0, segments - 1))"))
        .withColumns(
            {
                "before": F.expr("left(text, int(segment * span div segments))"),
                "after": F.expr(
                    "right(text, int(span - (segment + 1) * span div segments))"
                ),
            }
        )
        .select("id", F.xxhash64("block", "span", "before", "after"))
    )
