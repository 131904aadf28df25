"""Daily pipeline configuration: source tables, cleaning rules, quality checks and marts to publish."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from orderlake.functions.parsing import PARSERS_BY_TYPE
from orderlake.schemas import (
    CANCELLED,
    COMPLETED,
    ORDER_FEEDS,
    SILVER_TABLES,
    SOURCE_TABLES,
)

CHECK_KINDS = ("not_null", "unique", "positive", "at_most", "one_of")
MART_NAMES = ("daily_sales_summary", "customer_lifetime_value", "top_products")


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for orders and per-batch deduplication keys for customers and products."""

    drop_null_columns: tuple[str, ...] = ("order_id", "customer_id")
    valid_status_values: tuple[str, ...] = (COMPLETED, CANCELLED)
    min_quantity: float = 1.0
    customer_dedupe_on: tuple[str, ...] = ("customer_id",)
    product_dedupe_on: tuple[str, ...] = ("product_id",)

    def __post_init__(self) -> None:
        if string_fields := [
            name for name, value in vars(self).items() if isinstance(value, str)
        ]:
            raise ValueError(
                f"{', '.join(string_fields)} must be a list or a number, not text"
            )

    def dedupe_on(self, dimension: str) -> tuple[str, ...]:
        """Return the deduplication key for ``customers`` or ``products``. An empty key disables deduplication."""
        return {
            "customers": self.customer_dedupe_on,
            "products": self.product_dedupe_on,
        }[dimension]


@dataclass(frozen=True)
class Check:
    """A data quality check applied to each batch of a table. It fails if any of its columns violates it.

    ``at_most`` requires a ``limit`` and ``one_of`` requires the allowed ``values``. ``tolerance`` is the fraction
    of a batch's rows that may violate the check.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    tolerance: float = 0.0
    limit: float | None = None
    values: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in CHECK_KINDS:
            raise ValueError(f"unknown check {self.kind!r}; choose from {CHECK_KINDS}")
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError("a check needs a list of columns")
        if not 0 <= self.tolerance <= 1:
            raise ValueError("tolerance is a share between 0 and 1")
        if self.kind == "at_most" and (self.limit is None or math.isnan(self.limit)):
            raise ValueError("an at_most check needs a limit")
        if self.kind == "one_of" and not self.values:
            raise ValueError("a one_of check needs values")


DEFAULT_RULES = CleaningRules()
GATE_CHECKS = (
    Check("fact_orders", "not_null", ("order_id", "customer_id", "product_id")),
    Check("fact_orders", "unique", ("order_id",)),
    Check("fact_orders", "positive", ("quantity",)),
    Check("dim_customers", "unique", ("customer_id",)),
)


@dataclass(frozen=True)
class SourceTable:
    """An additional source table, delivered as ``<name>.csv`` and loaded into a Silver table of the same name.

    ``columns`` maps each column to its type. Missing and unparseable values become null, the ``lower_case`` and
    ``strip`` columns are normalized, and nulls are filled from ``defaults``. Rows missing a ``required`` value are
    then dropped, and each batch is deduplicated on ``key``, keeping the first row. A batch is published if it passes
    all ``checks``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lower_case: tuple[str, ...] = ()
    strip: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()

    def __post_init__(self) -> None:
        reserved_names = {*SOURCE_TABLES, *SILVER_TABLES, *ORDER_FEEDS.values()}
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", self.name)
            or self.name in reserved_names
        ):
            raise ValueError(f"{self.name!r} cannot name a further table")
        if unknown := set(self.columns.values()) - set(PARSERS_BY_TYPE):
            raise ValueError(
                f"unknown types {sorted(unknown)}; choose from {tuple(PARSERS_BY_TYPE)}"
            )
        if unknown := self.needed_columns.union(
            self.lower_case, self.strip, self.defaults
        ) - set(self.columns):
            raise ValueError(f"{self.name} has no columns {sorted(unknown)}")
        if any(check.table != self.name for check in self.checks):
            raise ValueError(f"the checks of {self.name} must be about that table")

    @property
    def needed_columns(self) -> set[str]:
        """The columns a source file must contain. Other columns are filled with null when absent."""
        return {*self.key, *self.required}.union(
            *(check.columns for check in self.checks)
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Self:
        """Build a table definition from parsed YAML or JSON. Its checks inherit the table name."""
        checks = tuple(
            Check(config["name"], **_lists_to_tuples(check))
            for check in config.get("checks", ())
        )
        return cls(**_lists_to_tuples(config) | {"checks": checks})


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a lake.

    If ``export_path`` is set, every Gold refresh also exports each mart to ``<export_path>/<mart>/parquet`` and ``csv``.
    """

    raw_tables: tuple[str, ...] = SOURCE_TABLES
    rules: CleaningRules = DEFAULT_RULES
    gate_checks: tuple[Check, ...] = GATE_CHECKS
    gold_marts: tuple[str, ...] = MART_NAMES
    export_path: str | None = None
    extra_tables: tuple[SourceTable, ...] = ()

    def __post_init__(self) -> None:
        if unknown := set(self.gold_marts) - set(MART_NAMES):
            raise ValueError(
                f"unknown marts {sorted(unknown)}; choose from {MART_NAMES}"
            )
        if unknown := {check.table for check in self.gate_checks} - set(SILVER_TABLES):
            raise ValueError(
                f"cannot check {sorted(unknown)}; choose from {SILVER_TABLES}"
            )

    @property
    def landed_tables(self) -> tuple[str, ...]:
        """The names of all tables ingested into Bronze."""
        return tuple(
            dict.fromkeys(
                [*self.raw_tables, *(table.name for table in self.extra_tables)]
            )
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Self:
        """Build settings from parsed YAML or JSON. Missing keys use their defaults; unknown keys raise an error."""
        fields = _lists_to_tuples(config)
        prefixes = {"orders": "", "customers": "customer_", "products": "product_"}
        try:
            rules = {
                prefixes[table] + name: value
                for table, section in fields.pop("silver_rules", {}).items()
                for name, value in _lists_to_tuples(section).items()
            }
            if "gate_checks" in fields:
                fields["gate_checks"] = tuple(
                    Check(**_lists_to_tuples(check)) for check in fields["gate_checks"]
                )
            fields["extra_tables"] = tuple(
                map(SourceTable.from_mapping, fields.get("extra_tables", ()))
            )
            return cls(rules=CleaningRules(**rules), **fields)
        except (AttributeError, KeyError, TypeError) as error:
            raise ValueError(f"invalid settings: {error}") from error


DEFAULT_SETTINGS = Settings()


def _lists_to_tuples(section: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in section.items()
    }
