from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paytally.llm.pieces import decode_pieces
from paytally.llm.tables import SCHEMAS, read_piece_model
from paytally.storage.scratch import stage
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import create_arrow_table, assert_rows_equal, collect_rows

TOXIC, COPY, LEAK, SECRET = 1000, 1001, 1002, 1003


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = Random(1)
    benchmark_text = generate_text(rng, 25)
    texts = {
        doc_id: generate_text(rng, 60) + " soggy fool" * (doc_id % 5 == 0)
        for doc_id in range(200)
    }
    texts |= {
        TOXIC: f"Soggy {generate_text(rng, 60)} fool.",
        COPY: texts[1].replace(" ", "\n"),
        LEAK: f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 200)}",
        # Dummy password used only for this test.
        SECRET: "log in with password=not-a-real-one please",
    }
    tables = {
        "documents": texts.items(),
        "labels": [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)],
        "benchmark": [(1, benchmark_text)],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir), texts


def test_run_returns_tokenized_clean_documents(spark, corpus):
    corpus_dir, texts = corpus
    clean_rows = [(doc_id, texts[doc_id]) for doc_id in range(200) if doc_id % 5]
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), read_piece_model()
    )
    assert_rows_equal(
        decoded_df, [*clean_rows, (SECRET, "log in with [SECRET] please")]
    )


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, corpus):
    corpus_dir, texts = corpus
    rows = [*texts.items(), *make_edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    remaining_ids = [doc_id for doc_id, _ in rows]
    dropped_ids_by_stage = {
        "toxicity": [TOXIC, *range(0, 200, 5)],
        "near_duplicates": [COPY, 9001, 9002, None, 9010],
        "decontamination": [LEAK],
    }
    *cleaning_stages, (_, tokenise) = corpus_pipeline.STAGES
    for stage_name, run_stage in cleaning_stages:
        input_dtypes = docs_df.dtypes
        docs_df = stage(run_stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids_by_stage.get(stage_name, []):
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(remaining_ids))
    text_lengths = collect_rows(docs_df, "text", "n_chars")
    assert all(
        n_chars == (None if text is None else len(text))
        for text, n_chars in text_lengths
    )
    assert_rows_equal(
        tokenise(spark, docs_df, corpus_dir).select("doc_id"), zip(remaining_ids)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_table(spark, corpus, name):
    assert (
        collect_rows(
            dict(corpus_pipeline.STAGES)[name](
                spark, create_documents_df(spark, []), corpus[0]
            )
        )
        == []
    )
