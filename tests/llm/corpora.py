"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = "document row host line lines node bucket fingerprint score segment term ids findings _words _salt".split()


def prose(seed, words, vocabulary=5000):
    """Generate a text of random words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(words)
    )


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, LONG_TEXT),
    (904, prose("repeated", 60)),
    (904, prose("repeated", 60)),
    (905, prose("one id", 60)),
    (905, prose("two texts", 60)),
    (None, prose("no id", 60)),
    (None, None),
    (
        -1,
        "\ufeff\u00c9cole\x00 Stra\u00dfe\u00a0\u0130 \u65e5\u672c\u8a9e \U0001f600\r\n\u03a3\u0391\u03a3 e\u0301",
    ),
]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding extra columns to expose name collisions."""
    doc_ids, texts, sources = (
        [row[i] if i < len(row) else None for row in rows] for i in range(3)
    )
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(
        pa.table([doc_ids, texts, sources], schema=schema)
    ).coalesce(n_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    local_rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_equals_sql(df, data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert to_multiset(df) == to_multiset(expected.fetchall())
