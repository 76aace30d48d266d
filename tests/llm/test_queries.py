"""End-to-end tests of the corpus queries and pipeline against complete data directories."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from quoteloom.llm import queries, sql
from quoteloom.llm.steps import materialize_and_release_shuffle
from quoteloom.sources.folder import table_path
from tests.comparison import assert_matches_sql
from tests.llm.corpora import collect_by_doc_id, documents, generate_words, words


def read_sample_table(sample_dir, name):
    return pd.read_parquet(table_path(sample_dir, name))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        read_sample_table(sample_dir, "documents")
        .set_index("doc_id")
        .text.fillna("")
        .to_dict()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES_SQL),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["lines", "documents"],
)
def test_exact_joins_match_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_language_model_scores(spark, sample_dir, texts):
    rows_by_id = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    token_counts = {doc_id: len(words(text)) + 1 for doc_id, text in texts.items()}
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id, 10)
    )
    for doc_id, text in texts.items():
        row = rows_by_id[doc_id]
        bits = rows_by_id[doc_id].bits_per_byte * (len(text.encode()) + 1)
        assert (row.held_out, row.n_tokens) == (
            not assign_fold(doc_id, 10),
            token_counts[doc_id],
        )
        assert (row.train_tokens, row.score) == (
            train_tokens,
            pytest.approx(-bits * math.log10(2)),
        )


def test_secret_spans(spark, sample_dir, texts):
    assign_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    rows_by_id = collect_by_doc_id(queries.secret_spans(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        formatted_spans = [span[2] for span in spans]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            sha256(",".join(formatted_spans).encode()),
        )
        assert set(formatted_spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_nearest_neighbours(spark, large_sample_dir):
    embeddings_pdf = read_sample_table(large_sample_dir, "embeddings")
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    unit_vectors = pd.DataFrame(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), embeddings_pdf.vec_id
    )
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id in embeddings_pdf.vec_id[embeddings_pdf.vec_id % 50 == 0]
        for neighbour_id in (unit_vectors @ unit_vectors.loc[query_id])
        .drop(query_id)
        .nlargest(5)
        .index
    }
    result_df = queries.nearest_neighbours(spark, large_sample_dir).select(
        "query_id", "vec_id"
    )
    assert len(exact_pairs & set(map(tuple, result_df.collect()))) >= 0.9 * len(
        exact_pairs
    )


def test_benchmark_leaks(spark, sample_dir, texts):
    items = [
        text.casefold() for text in read_sample_table(sample_dir, "benchmark").text
    ]
    contaminated_ids = {
        i for i, text in texts.items() if any(item in text.casefold() for item in items)
    }
    rows_by_id = collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir))
    assert (
        contaminated_ids
        and {doc_id for doc_id in texts if rows_by_id[doc_id].contaminated}
        == contaminated_ids
    )


def test_quality_scores_on_held_out_labels(spark, large_sample_dir):
    scores = queries.quality_scores(spark, large_sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        assign_fold(doc_id, 4) == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        read_sample_table(large_sample_dir, "labels")
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.95
    ).all()


def test_bpe_round_trip(spark, sample_dir, texts, library_encoding):
    rows_by_id = collect_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    for doc_id, text in texts.items():
        ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        assert rows_by_id[doc_id] == (
            doc_id,
            len(ids),
            sha256(ids),
            sha256(text.encode()),
        )


def test_document_shards(spark, sample_dir, texts):
    rows_by_id = collect_by_doc_id(queries.document_shards(spark, sample_dir))
    assert {row.shard for row in rows_by_id.values()} == set(range(24))
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id][1:4] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
        )


def write_input_tables(spark, data_dir, docs_df, label_rows, benchmark_rows):
    tables = {
        "documents": docs_df,
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return str(data_dir)


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    clean_texts = [" ".join(generate_words(rng, 120)) for _ in range(30)]
    # Generate low-quality text by repeating each word.
    noisy_texts = [
        " ".join(word for word in generate_words(rng, 12) for _ in range(10))
        for _ in range(30)
    ]
    question, unique_line, filler = (
        " ".join(generate_words(rng, length)) for length in (20, 100, 100)
    )
    injected_docs = {
        100: clean_texts[0],
        101: f"{clean_texts[1]}\n{unique_line}",
        102: " ".join(clean_texts[2].split()[:60])
        + "\n"
        + " ".join(clean_texts[2].split()[60:]),
        103: f"{filler} {question}",
    }
    docs_df = documents(
        spark, [*clean_texts, *noisy_texts, *injected_docs.items(), (None, None)]
    )
    docs_df = docs_df.withColumns(
        {"n_chars": F.length("text"), "removed_lines": lit("mine")}
    )
    label_rows = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 55)]
    data_dir = write_input_tables(spark, tmp_path, docs_df, label_rows, [(1, question)])

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filters, [set(range(30, 60)), {100}, {102}, {103}], strict=True
    ):
        input_df = docs_df
        docs_df = materialize_and_release_shuffle(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert (
            collect_by_doc_id(input_df).keys() - collect_by_doc_id(docs_df).keys()
            == removed_ids
        )
    deduped_row = collect_by_doc_id(docs_df)[101]
    assert (deduped_row.text, deduped_row.n_chars, deduped_row.removed_lines) == (
        unique_line,
        len(unique_line),
        "mine",
    )
    encoded = collect_by_doc_id(tokenize(spark, docs_df, data_dir))
    assert (
        encoded[101].decoded_sha256 == sha256(unique_line.encode())
        and encoded[None].n_tokens == 0
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
