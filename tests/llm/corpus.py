"""Synthetic corpus builders and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "sé",
    "ti",
    "vo",
)

# The operators' intermediate column names, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_record",
        "_document",
        "_numbers",
        "_content",
        "_entries",
        "_leaks",
        "_assessment",
    ),
    *("_further", "_removed", "id", "key", "node", "size", "line", "count", "page"),
    *("a.b", "odd`name"),
)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a sentinel column for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_names``."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> list:
    """Assert that column names are unique and sentinel columns are intact, then return the rows."""
    assert len(df.columns) == len({name.lower() for name in df.columns})
    rows = df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by ``doc_id``."""
    return dict(df.select("doc_id", column).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a sentence of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "xyzé"
) -> str:
    """Apply ``n_edits`` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
