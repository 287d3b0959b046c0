"""The password in this module is synthetic test data."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from crewledger.llm.tokenizing import read_tokenizer
from crewledger.sources.scratch import materialize
from tests.llm.corpora import DOCUMENTS_SCHEMA, Document, generate_text
from tests.support import rows_of


def test_each_stage_applies_its_transform_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = [Document(n, generate_text(n, 80), source="ab"[n % 2]) for n in range(40)]
    clean += [
        Document(n, generate_text(n, 80, "éuxlmq"), "fr", "c") for n in range(40, 60)
    ]
    unclassifiable = [Document(100, "12345 !!!"), Document(101, None)]
    duplicates = [
        clean[0]._replace(doc_id=102),
        clean[1]._replace(doc_id=103, text=f"{clean[1].text} and more"),
    ]
    doc_with_secret = Document(
        104, f"{generate_text(104, 80)} password=hunter22", source="a"
    )
    redacted_doc = doc_with_secret._replace(
        text=f"{generate_text(104, 80)} <redacted>",
        n_chars=len(generate_text(104, 80)) + 11,
    )

    df, stage_outputs = (
        spark.createDataFrame(
            [*clean, *unclassifiable, *duplicates, doc_with_secret], DOCUMENTS_SCHEMA
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == list(Document._fields)
        stage_outputs.append(df := materialize(stage(spark, df, str(tmp_path)), name))
    identified, deduped, scanned, mixed = map(rows_of, stage_outputs[:-1])
    assert identified == Counter([*clean, *duplicates, doc_with_secret])
    assert deduped == Counter([*clean, doc_with_secret])
    assert scanned == Counter([*clean, redacted_doc])
    assert set(mixed) <= set(scanned) and Counter(
        row[3] for row in mixed.elements()
    ) == {"a": 42, "b": 33, "c": 17}

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter(
        token_id
        for row in mixed.elements()
        for token_id in [*tokenizer.encode(row[1]).ids, 1]
    )
    assert (
        Counter(
            token_id
            for piece in df.collect()
            for token_id in np.frombuffer(piece.ids, "<u4").tolist()
        )
        == expected
    )


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_documents, tmp_path
):
    input_rows = rows_of(odd_documents)
    *document_dfs, packed_df = (
        stage(spark, odd_documents, str(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == odd_documents.dtypes for df in document_dfs)
    identified, deduped, scanned, mixed = map(rows_of, document_dfs)
    assert identified <= input_rows and not any(
        any(map(str.isalpha, row[1] or "")) for row in input_rows - identified
    )
    assert deduped <= input_rows and sorted(
        row[0] for row in (input_rows - deduped).elements()
    ) == [5, 6, 12]
    assert scanned.total() == input_rows.total() and {
        row[0] for row in scanned - input_rows
    } == {10, 2**63 - 1}
    assert mixed <= input_rows + input_rows and not {row[0] for row in mixed} & {
        1,
        2,
        3,
    }
    assert rows_of(packed_df.filter("start = 0"), "doc_id") == rows_of(
        odd_documents, "doc_id"
    )


def test_language_stage_preserves_unlabelled_corpus(spark, tmp_path):
    unlabelled = [Document(n, generate_text(n, 20), lang=None) for n in range(5)]
    result_df = corpus_pipeline.identify_language(
        spark, spark.createDataFrame(unlabelled, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert rows_of(result_df) == Counter(unlabelled)


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_documents, no_documents, tmp_path
):
    odd_documents.write.parquet(str(tmp_path / "odd" / "documents.parquet"))
    packed_doc_ids = {
        doc_id
        for (doc_id,) in rows_of(
            corpus_pipeline.run(spark, str(tmp_path / "odd")), "doc_id"
        )
    }
    assert {5, None, -(2**63), 9, 10} <= packed_doc_ids and not packed_doc_ids & {
        1,
        2,
        3,
        4,
        6,
        12,
    }

    no_documents.write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).isEmpty()
