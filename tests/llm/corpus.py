"""Small synthetic test corpora and shared brute-force reference implementations."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook.operators.frames import local_frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th he in er an re on ing tion ble sh wh".split(),
    "de": "sch ung keit ein ich pf tz ä ö ü ß ver".split(),
    "es": "ción ñ que ado ll rr os as í ja mente do".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id size score spans rank content label kept links position positions weights terms host rule"
    " token_ids decoded lang_pred place first version lot kind count value fingerprint sequence"
).split()


def generate_text(num_words: int, seed, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, language[, source]]) tuples."""
    records = [
        (*row, *["en", "web"][len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return local_frame(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols, "'extra' AS `with.dot`")


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def brute_force_components(
    items: Mapping[int, object], is_linked: Callable[..., bool]
) -> list[tuple]:
    """Return (id, degree, component id, is representative) for each item.

    Each connected component is identified and represented by its minimum id.
    """
    neighbors = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    components = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (key := stack.pop()) not in components:
                components[key] = start
                stack += neighbors[key]
    return [
        (key, len(neighbors[key]), components[key], components[key] == key)
        for key in items
    ]
