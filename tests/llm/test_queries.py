"""Tests for the queries and the pipeline on sample, edge-case and empty tables."""

import os
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimledger.llm import queries, sql
from claimledger.llm.token_counts import read_vocabulary
from claimledger.session import pin_as_table
from tests.helpers import assert_same_rows, by, collect_rows, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    count_by_columns,
)
from tests.llm.test_mixing import assert_on_target
from tests.llm.test_sharding import assert_balanced, group_by_shard
from tests.llm.test_token_counts import make_word_piece_tokenizer

TABLES = ("documents", "labels", "benchmark", "embeddings")


def write_corpus_tables(data_dir: str, folder, **tables: list[dict]) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        table = pa.Table.from_pylist(
            tables.get(name, []), pq.read_schema(f"{data_dir}/{name}.parquet")
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
    ],
    ids=["near duplicates", "benchmark overlap", "embeddings"],
)
def test_matches_reference_sql_and_handles_empty_tables(
    spark, data_dir, tmp_path, query, statement
):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            collect_rows(query(spark, data_dir)),
            pa.table(connection.sql(statement)).to_pylist(),
        )
    assert query(spark, write_corpus_tables(data_dir, tmp_path)).isEmpty()


def test_near_duplicate_groups_include_link_counts(spark, data_dir, tmp_path):
    words = generate_text(1, 110).split()
    chain = [" ".join(words[start : start + 100]) for start in (0, 4, 8)]
    near_duplicates = [f"{generate_text(2, 100)} {suffix}" for suffix in "aabcd"]
    rows = [
        make_doc(n, text)
        for n, text in enumerate(
            [*chain, *near_duplicates, generate_text(3, 100), None]
        )
    ]
    groups_df = queries.near_duplicate_groups(
        spark, write_corpus_tables(data_dir, tmp_path, documents=rows)
    )
    expected = [(0, 1), (0, 2), (0, 1), *[(3, 4)] * 5, (8, 0), (9, 0)]
    assert by(groups_df, "doc_id", "component_id", "n_links") == dict(
        enumerate(expected)
    )


def test_shards_are_balanced_and_preserve_text(spark, data_dir, texts):
    rows = by(queries.balanced_shards(spark, data_dir), "doc_id")
    assert {n: (row["size"], row["text_crc32"]) for n, row in rows.items()} == {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    assert_balanced([row | {"text": texts[n]} for n, row in rows.items()], 16)


def test_source_weights_cycle_in_code_point_order(spark, data_dir, tmp_path):
    assert_on_target(collect_rows(queries.source_mix(spark, data_dir)))
    rows = [
        make_doc(n, generate_text(n, 9), source=source)
        for n, source in enumerate(["a", None, "é", "Z", "b"])
    ]
    mix_df = queries.source_mix(
        spark, write_corpus_tables(data_dir, tmp_path, documents=rows)
    )
    assert by(mix_df, "source", "target") == {
        "Z": 5,
        "a": 10,
        "b": 15,
        "é": 5,
        None: 10,
    }


def test_detects_held_out_toxicity_without_label_leakage(spark, data_dir, tmp_path):
    source_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    scores = by(queries.toxicity_scores(spark, source_dir), "doc_id")
    labels = read_stored_rows(source_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    confusion_counts = count_by_columns(
        [label | scores[label["doc_id"]] for label in labels],
        "held_out",
        "toxic",
        "predicted",
    )
    assert confusion_counts[True, 1, 1] > 9 * max(
        confusion_counts[True, 1, 0], confusion_counts[True, 0, 1]
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ scores[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    flipped_dir = write_corpus_tables(
        source_dir,
        tmp_path,
        documents=read_stored_rows(source_dir, "documents"),
        labels=flipped_labels,
    )
    assert by(queries.toxicity_scores(spark, flipped_dir), "doc_id") == scores


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = by(queries.document_languages(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 4 == 2)
        for n, row in predictions.items()
    )
    rows = [
        row | predictions[row["doc_id"]]
        for row in read_stored_rows(data_dir, "documents")
    ]
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    tokenizer = make_word_piece_tokenizer(read_vocabulary(path))
    assert by(queries.word_piece_counts(spark, data_dir), "doc_id", "n_tokens") == {
        n: len(tokenizer.encode(text)) for n, text in texts.items()
    }


def test_long_lines_are_unique_after_deduplication(spark, data_dir, texts):
    rows = by(queries.deduplicated_texts(spark, data_dir), "doc_id")
    assert all(
        len(rows[n]["text"]) + rows[n]["n_removed_chars"] == len(text)
        for n, text in texts.items()
    )
    lines = [
        line
        for row in rows.values()
        for line in row["text"].split("\n")
        if len(line.split()) >= 8
    ]
    assert len(lines) == len(set(lines))


def test_each_pipeline_stage_produces_expected_documents(spark, data_dir, tmp_path):
    # The toxic word and the benchmark item are synthetic.
    clean = [
        make_doc(n, generate_text(n, 120), source="ab"[n % 4 == 0]) for n in range(200)
    ]
    toxic = [
        make_doc(n, generate_text(n, 50) + " grunz grunz") for n in range(200, 240)
    ]
    duplicates = [
        make_doc(240, clean[1]["text"]),
        make_doc(241, clean[2]["text"].upper() + " again"),
    ]
    contaminated = [
        make_doc(242, generate_text(242, 300) + " " + generate_text(-1000, 12))
    ]
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(0, 240, 2)]
    corpus_dir = write_corpus_tables(
        data_dir,
        tmp_path,
        labels=labels,
        benchmark=[{"item_id": 1, "text": generate_text(-1000, 30)}],
    )

    docs_df = documents(spark, clean + toxic + duplicates + contaminated)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(clean[0])
        docs_df = pin_as_table(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(
            sorted(collect_rows(docs_df), key=lambda row: row["doc_id"])
        )
    assert stage_outputs[:3] == [
        clean + duplicates + contaminated,
        clean + contaminated,
        clean,
    ]
    assert count_by_columns(stage_outputs[3], "source") == pytest.approx(
        {("a",): 200 / 3, ("b",): 400 / 3}, abs=1
    )
    assert count_by_columns(stage_outputs[4], "doc_id") == count_by_columns(
        stage_outputs[3], "doc_id"
    )
    assert all(group_by_shard(stage_outputs[4], 16))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_pipeline_handles_edge_case_rows(spark, data_dir, tmp_path, rows):
    labels = [
        {"doc_id": 4, "toxic": 0},
        {"doc_id": 4, "toxic": None},
        {"doc_id": None, "toxic": 1},
    ]
    result = collect_rows(
        corpus_pipeline.run(
            spark,
            write_corpus_tables(data_dir, tmp_path, documents=rows, labels=labels),
        )
    )
    group_by_shard(result, 16)
    assert {row["doc_id"] for row in result} == (
        {4, 5, 6, 7, 9, None, -(2**63)} if rows else set()
    )
