"""Small test corpora and helpers. All text, in every language, is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

Document = tuple[int | None, str | None]

SYLLABLES = {
    "north": ("th", "er", "ing", "wh", "ly", "and"),
    "south": ("ción", "ña", "os", "que", "rr", "do"),
    "east": ("sch", "ung", "keit", "ü", "pf", "ei"),
    "west": ("ны", "ст", "ов", "ка", "ре", "ли"),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "variant",
        "_spare0",
        "_SPARE1_doc",
        "start",
        "end",
        "label",
        "count",
        "size",
        "rank",
        "token",
        "tokens",
    ),
    *(
        "anchor",
        "line_hash",
        "fingerprint",
        "head",
        "kept",
        "removed",
        "score",
        "n_words",
        "n_lines",
        "offset",
        "host",
    ),
    *("pii_spans", "verdict", "entries", "n_turns", "a.b"),
)


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate seeded random text in which word trigrams almost never repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 100) for seed in range(1000, 1300))
EDGE_CASE_DOCUMENTS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \n\t\x0b\x0c\r "),
    (904, "1234 !!! \x00"),
    *[(905, generate_text(905, 40))] * 3,
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40) + "\n" + generate_text(907, 30)),
    (None, generate_text(905, 40) + "\nÉ😀\u00a0É " + generate_text(908, 30, "west")),
    (None, None),
    (-(2**63), generate_text(909, 20)),
    (910, LONG_TEXT),
]


def make_documents_df(spark: SparkSession, docs: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame that also contains all CONFLICTING_COLUMNS."""
    return add_conflicting_columns(make_df(spark, docs, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of CONFLICTING_COLUMNS with the sentinel value "mine"."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: list[dict], *overwritten: str) -> None:
    """Assert that the `overwritten` columns changed and all other conflicting columns are preserved."""
    assert result and all(
        (row[name] == "mine") != (name in overwritten)
        for row in result
        for name in CONFLICTING_COLUMNS
    )


def normalize_and_sort_documents(docs: Iterable[Document]) -> list[Document]:
    """Replace null texts with empty strings, deduplicate, and sort in the order the operators use."""

    def sort_key(doc: Document) -> tuple:
        return (
            doc[0] is None,
            doc[0] or 0,
            xxhash.xxh64_intdigest(doc[1].encode(), 42) ^ 1 << 63,
        )

    return sorted({(doc_id, text or "") for doc_id, text in docs}, key=sort_key)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from a sample dataset as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_documents(data_dir: str) -> list[Document]:
    """Read the (doc_id, text) pairs from a sample dataset."""
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
