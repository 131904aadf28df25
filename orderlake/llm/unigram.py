"""A word-level unigram model with add-one (Laplace) smoothing, used as a baseline for stronger models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.scoring import CountBasedModel, count_events
from orderlake.operators.joins import lookup_join


def train_unigram(docs: DataFrame) -> CountBasedModel:
    """Train a unigram model, tokenizing each text into ASCII-lowercased words followed by an end token.

    With N tokens and a vocabulary of size V, a token with count c has probability (c + 1) / (N + V + 1). Null and
    empty texts contribute only the end token, and duplicate rows are counted each time. For an empty corpus, every
    token has probability 1.
    """
    counts = count_events(docs, _tokenize, "string")
    denominator = counts.agg(F.zeroifnull(F.sum("count")) + F.count("*") + 1).first()[0]

    def add_log_probs(events: DataFrame) -> DataFrame:
        count = F.zeroifnull("count")
        joined = lookup_join(events, counts, ["event"])
        return joined.withColumns(
            {"log10p": F.log10((count + 1) / denominator), "known": count > 0}
        ).drop("count")

    return CountBasedModel(_tokenize, counts, add_log_probs)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    # A trailing space makes the split end in an empty string. No word is empty, so it serves as the end token.
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), space, separator)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
