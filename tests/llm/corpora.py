"""Small test corpora. All texts, credentials and malformed records are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import create_local_df

TABLES = ("documents", "labels", "benchmark", "pages")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key row root fingerprint component_id passages n_words scan odds keep quality blob place content hash record "
    "twin weight part shard start block size offset target taken copies event count held_out score"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = "th er in on an re he nd st en es ou ti ly ing ble".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 10 + [".", ","]) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def read_rows(table_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table as dicts, replacing null text with an empty string."""
    rows = pq.read_table(f"{table_dir}/{table}.parquet").to_pylist()
    return [row | {"text": row["text"] or ""} if "text" in row else row for row in rows]


def write_edge_case_corpus(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables plus nulls in every column, duplicate rows and IDs, extreme texts and conflicting columns."""
    item_text = read_rows(sample_dir, "benchmark")[0]["text"]
    secrets = f'é😀 Token = "{"0a" * 15}" secret: secret: abcdefg AKIA{"Z" * 16} AKIA{"Z" * 15} API_KEY=short'
    texts = [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "one"),
        (9006, "ÉA  İb c\x1cd\x00"),
        (9007, generate_prose(1, 30_000)),
        (9008, "a" * 3000),
        (9009, secrets),
        (9010, f"😀 {item_text.upper()} --"),
        (9011, generate_prose(2, 90)),
        (9011, generate_prose(2, 90)),
        (9011, generate_prose(3, 90)),
        (None, generate_prose(4, 90)),
        (None, generate_prose(5, 90)),
        (None, generate_prose(3, 90)),
        (-7, "what is <|endoftext|> it's SHORT_item? é"),
        (2**62, "\x00" * 300),
    ]
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text, "source": None if i % 4 > 1 else "Émigré"}
            for i, (doc_id, text) in enumerate(texts)
        ],
        "labels": [
            {},
            {"quality": 1},
            {"doc_id": 9001},
            *({"doc_id": 9011, "quality": label} for label in (0, 1)),
        ],
        "benchmark": [
            {"item_id": 100, "text": "short item"},
            {"item_id": 99, "text": item_text},
            {"item_id": 98},
            {"text": "?"},
        ],
        "pages": [
            {},
            {"page_id": 9001, "html": ""},
            *[{"page_id": 9002, "html": "<p>Twice."}] * 2,
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.Table.from_pylist(table.to_pylist() + extra_rows[name], table.schema)
        for column in {
            "documents": CONFLICTING_COLUMNS,
            "pages": ["text", "n_chars"],
        }.get(name, []):
            table = table.append_column(column, pa.array(["extra"] * table.num_rows))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_corpus(sample_dir: str, output_dir: Path) -> str:
    """Write an empty table with the schema of each sample table."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
