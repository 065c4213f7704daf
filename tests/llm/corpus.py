"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.helpers import collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus some that need escaping.
CLASHING_COLUMNS = (
    "result",
    "RESULT_",
    "place",
    "piece",
    "row",
    "rows",
    "extra",
    "of_source",
    "extra_key",
    "rows_key",
    "whole",
    "findings",
    "digest",
    "label",
    "id",
    "first",
    "document",
    "rank",
    "weight",
    "node",
    "a.b",
    "`",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_doc(doc_id: int | None, text: str | None, **overrides) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": "xx", "source": "web", **overrides}


EDGE_CASE_DOCS = [
    make_doc(1, None),
    make_doc(2, ""),
    make_doc(3, " \t\n"),
    make_doc(4, "one"),
    make_doc(5, "ÉTÉ 漢字 😀 \0 İ"),
    make_doc(6, generate_text(6, 500_000)),
    *[make_doc(7, generate_text(7, 40))] * 3,
    make_doc(8, generate_text(7, 40), source=None, lang=None),
    make_doc(9, generate_text(9, 30)),
    make_doc(9, generate_text(10, 30)),
    make_doc(None, generate_text(11, 30)),
    make_doc(None, None, source=None, lang=None),
    make_doc(-(2**63), generate_text(12, 30)),
]


def documents(spark, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(df):
    return df.withColumns({column: lit(column) for column in CLASHING_COLUMNS})


def collect_and_check_passthrough(
    df, expected: list[dict], *ignored_columns: str
) -> list[dict]:
    """Collect `df`, asserting that it matches `expected` outside `ignored_columns` and preserves clashing columns."""
    actual = collect_rows(df)
    columns = [
        column for column in DOCUMENTS_SCHEMA.names if column not in ignored_columns
    ]
    assert count_by_columns(actual, *columns) == count_by_columns(expected, *columns)
    assert all(row[column] == column for row in actual for column in CLASHING_COLUMNS)
    return actual


def count_by_columns(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def reference_components(nodes, edges) -> dict:
    """Return each node's connected component, using label propagation until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
