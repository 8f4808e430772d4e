"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.tables import table_path

# Column names that the operators also use for intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "spans",
    "lines",
    "node",
    "seed",
    "source",
    "place",
    "repeat",
    "a.b",
]


def random_text(seed, num_words, vocabulary=5000):
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text, *positions, mark="changed"):
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def table(spark, records, partitions=3, **column_types):
    row_dicts = [dict(zip(column_types, record)) for record in records]
    df = spark.createDataFrame(pa.Table.from_pylist(row_dicts, pa.schema(column_types)))
    return df.repartition(partitions)


def documents(spark, texts):
    """Build a documents DataFrame from texts or (id, text) pairs, adding `CONFLICTING_COLUMNS`."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "string")
    return table(
        spark,
        [(*r, *CONFLICTING_COLUMNS) for r in records],
        doc_id="int64",
        text="string",
        **extra_columns,
    )


def stored(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())
