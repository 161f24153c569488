"""Test each corpus pipeline stage on targeted synthetic documents, and the full pipeline on the sample data."""

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from feedmill.llm.queries import PACKING_TOKENIZER
from feedmill.llm.tables import tokenizer_file
from feedmill.llm.word_encoding import ID_TYPE
from feedmill.storage import materialize
from tests.helpers import assert_rows_equal, use_scratch_dir, make_df, read_table_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(spark):
    clean_text = generate_text(0, 300)
    line = generate_text(1, 20)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 50_000)
    first_text = generate_text(4, 100)
    second_text = generate_text(5, 100)
    texts = {
        1: clean_text,
        2: f"{line}\n{passage}",
        3: f"{first_text}\n{line}",
        4: apply_random_edits(clean_text, 0, 2),
        5: f"{second_text}({passage})",
        6: "spam " * 100,
        7: None,
        8: "",
        9: long_text,
        None: generate_text(6, 100),
    }
    docs_df = documents(spark, [*texts.items(), (1, clean_text)]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_changes = {
        "quality_rules": {6: None, 7: None, 8: None},
        "line_dedup": {3: first_text},
        "near_dedup": {4: None},
        "suffix_array_dedup": {5: f"{second_text}()"},
    }
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in cleaning_stages] == list(expected_changes)
    for name, stage in cleaning_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text is not None
        }
        expected_rows = [
            *texts.items(),
            *[(1, clean_text)] * (name in ("quality_rules", "line_dedup")),
        ]
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected_rows],
        )

    ids_by_doc = {}
    for piece in pack(spark, docs_df, "").orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    make_df(spark, schema, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_sample_documents_without_duplicates(spark, data_dir, folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    with use_scratch_dir(folder):
        pieces = (
            corpus_pipeline.run(spark, data_dir)
            .filter("start = 0 AND doc_tokens > 1")
            .collect()
        )
    assert len(folder.names()) == 1
    assert (
        len({texts[piece.doc_id] for piece in pieces}) == len(pieces) > 0.7 * len(texts)
    )
