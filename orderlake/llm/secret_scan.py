"""Incremental secret scanning with a ledger of content-addressed blobs. Uses only built-in Spark functions."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.texts import text_or_empty
from orderlake.operators.dedupe import keep_first
from orderlake.operators.joins import broadcast_if_small, lookup_join
from orderlake.session import stage
from orderlake.sources.files import Folder

_FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, rule_version: string>>"
)
_LEDGER_ENTRY_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its ``secret_group`` has fewer than
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that editing a rule triggers a rescan."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to a secret-like name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet table that tracks the rule versions applied to each blob and their findings.

    It stores only hashes and offsets, never text. A scan and its findings are recorded in the same row, so an
    interrupted run leaves a valid ledger and the next run resumes the remaining work.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def entries(self) -> DataFrame:
        """Return one row per scan: the ``blob`` (SHA-256 of the content), its ``rule_versions`` and ``findings``."""
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(self._folder.path)

    def scan(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan ``docs`` and return each row's ``keys`` (e.g. path and commit) as ``place``, its ``blob`` and ``findings``.

        Only (blob, rule version) pairs missing from the ledger are scanned, however many rows share a blob.
        Each finding has the ``kind`` and the full match's ``start`` and exclusive ``end`` in code points. Findings are
        sorted by start, with ties broken by the order of ``rules``.

        ``text`` is never truncated, and null is treated as empty. Rows with null or duplicate keys are preserved.
        Other columns are ignored, and empty input produces no rows.
        """
        contents = docs.select(
            F.struct(*keys).alias("place"), text_or_empty().alias("text")
        )
        contents = contents.withColumn("blob", F.unhex(F.sha2("text", 256)))
        locations = stage(contents.drop("text"), "blob-places")
        current_versions = F.lit([rule.version for rule in rules])

        pending_blobs = stage(self._unseen(locations, current_versions), "unseen-blobs")
        if not pending_blobs.isEmpty():
            # On the first scan, the pending set scales with the corpus. Later it may be small enough to broadcast,
            # which avoids shuffling the texts.
            pending_lookup = (
                pending_blobs
                if self.entries().isEmpty()
                else broadcast_if_small(pending_blobs)
            )
            # Include the location hash in the join key to spread copies of a blob across tasks and avoid skew.
            blobs_to_scan = contents.withColumn("chosen", F.xxhash64("place")).join(
                pending_lookup, ["blob", "chosen"]
            )
            _scan_blobs(blobs_to_scan, rules).write.mode("append").parquet(
                self._folder.path
            )

        scan_results = lookup_join(
            locations, self._findings(current_versions), ["blob"]
        )
        return scan_results.withColumn(
            "findings", F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
        )

    def _unseen(self, locations: DataFrame, current_versions: Column) -> DataFrame:
        """Return blobs with pending ``rule_versions``, each with the hash of one location to read from (``chosen``)."""
        scanned_blobs = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        blobs = (
            locations.groupBy("blob")
            .agg(F.min(F.xxhash64("place")).alias("chosen"))
            .join(scanned_blobs, "blob", "left")
        )
        pending_versions = F.coalesce(
            F.array_except(current_versions, "seen"), current_versions
        )
        return blobs.select(
            "blob", "chosen", pending_versions.alias("rule_versions")
        ).filter("size(rule_versions) > 0")

    def _findings(self, current_versions: Column) -> DataFrame:
        rule_rank = F.array_position(current_versions, F.col("finding.rule_version"))
        current_findings = (
            self.entries()
            .select("blob", F.explode("findings").alias("finding"))
            .filter(rule_rank > 0)
        )
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("finding.start", rule_rank.alias("rank"), "finding"))
        )
        return current_findings.groupBy("blob").agg(
            sorted_findings["finding"].alias("findings")
        )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return their ledger entries. A match's end offset is the running sum of gap and match lengths."""
    matches_by_rule = blobs.select(
        "blob",
        "rule_versions",
        F.array_compact(F.array(*map(_match_lengths, rules))).alias("by_rule"),
    )
    matches = (
        keep_first(matches_by_rule, ["blob"], ["blob"])
        .select("blob", "rule_versions", F.inline_outer("by_rule"))
        .select(
            "blob",
            "rule_versions",
            "kind",
            "rule_version",
            "min_length",
            F.posexplode_outer("matches"),
        )
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("pos")
    matches_with_offsets = matches.withColumn(
        "end", F.sum(F.expr("col.gap + col.length")).over(cumulative_window)
    )
    finding = F.struct(
        F.expr("end - col.length AS start"), "end", "kind", "rule_version"
    )
    findings = F.collect_list(F.when(F.expr("col.secret >= min_length"), finding))
    return matches_with_offsets.groupBy("blob", "rule_versions").agg(
        findings.alias("findings")
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap. Null unless the rule is pending and matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = {
        "gap": F.split(text, pattern),
        "length": F.regexp_extract_all(text, pattern, 0),
        "secret": F.regexp_extract_all(text, pattern, rule.secret_group),
    }
    lengths = [
        F.transform(strings, F.length).alias(name) for name, strings in parts.items()
    ]
    result = F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.version).alias("rule_version"),
        F.lit(rule.min_length).alias("min_length"),
        F.arrays_zip(*lengths).alias("matches"),
    )
    return F.when(
        F.array_contains("rule_versions", rule.version) & text.rlike(rule.pattern),
        result,
    )
