"""Tests for the corpus pipeline. The toxic terms and the password are synthetic."""

from __future__ import annotations

from itertools import groupby

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df


def run_pipeline(spark, folder, rows, labels):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(folder))


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, byte_tokenizer
):
    clean = {n: generate_text(n, 40) for n in range(100)}
    passage = generate_text(500, 60)
    toxic = {n: f"{generate_text(n, 30)} gronkface" for n in range(100, 130)}
    edge_cases = {
        200: clean[1],
        201: f"{clean[2]} more",
        202: f"{generate_text(202, 80)}<{passage}>",
        203: f"({passage}){generate_text(203, 80)}",
        204: "my password = hunter2hunter2 is safe",
        205: "an unlabelled gronkface",
        206: None,
        None: "no id",
    }
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    pieces = run_pipeline(
        spark, tmp_path, [*(clean | toxic | edge_cases).items(), (3, clean[3])], labels
    )

    by_document = groupby(
        pieces.orderBy("doc_id", "start").collect(), lambda piece: piece.doc_id
    )
    texts = {
        n: byte_tokenizer.decode([id_ for piece in group for id_ in piece.ids][:-1])
        for n, group in by_document
    }
    changed = {
        202: f"{generate_text(202, 80)}<>",
        203: f"(){generate_text(203, 80)}",
        204: "my password = [SECRET] is safe",
    }
    assert texts == clean | changed | {206: "", None: "no id"}


def test_recomputes_n_chars_when_text_changes(spark):
    docs = create_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, "token=" + "x" * 30, 36), (2, None, None)],
    )
    redacted = corpus_pipeline.without_secrets(spark, docs, "")
    assert sorted(redacted.collect()) == [(1, "token=[SECRET]", 14), (2, None, None)]


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []
