import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, stored, table
from tests.support import rows
from touchline.llm.corpus import read, checkpoint_rows
from touchline.sources.tables import table_path

COLUMNS = dict(doc_id="int64", text="string", lang="string", n_chars="int64")
EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "others", "removed_lines", "score", "rejected"]


def write_corpus(folder, docs, benchmark_texts):
    """Write the documents and benchmark tables, adding document columns with conflicting names."""
    schema = pa.schema(COLUMNS | dict.fromkeys(EXTRA_COLUMNS, "string"))
    records = [
        (doc_id, text, lang, len(text or ""), *EXTRA_COLUMNS)
        for doc_id, text, lang in docs
    ]
    documents = pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in records], schema
    )
    pq.write_table(documents, table_path(folder, "documents"))
    schema = pa.schema(dict(item_id="int64", text="string"))
    benchmark = pa.table([range(len(benchmark_texts)), benchmark_texts], schema=schema)
    pq.write_table(benchmark, table_path(folder, "benchmark"))
    return str(folder)


def test_each_stage_removes_expected_documents(spark, folders, tmp_path):
    generated = stored(folders["sf0.01"], "documents")
    line_langs = {
        line: row["lang"] for row in generated for line in row["text"].split("\n")
    }
    diverse = [
        (line, lang)
        for line, lang in line_langs.items()
        if len(set(line.split())) > 100
    ]
    distinct = list(
        {line[:30].lower(): (line, lang) for line, lang in diverse}.values()
    )[::5]
    clean_docs = [
        (doc_id, line, lang) for doc_id, (line, lang) in enumerate(distinct[:30])
    ]
    leaked_text = " ".join(clean_docs[3][1].split()[20:50])
    # Synthetic bad records, one or two per stage.
    bad_docs = [
        (100, None, None),
        (101, "1 2 3", "en"),
        (102, *clean_docs[0][1:]),
        (103, f"{clean_docs[1][1]}\n{distinct[30][0][:60]}", None),
        (104, f"Preface. {clean_docs[2][1]}", None),
        clean_docs[4],
    ]
    folder = write_corpus(tmp_path, clean_docs + bad_docs, [leaked_text])

    docs_df, expected_ids = read(spark, folder, "documents"), [
        row[0] for row in clean_docs + bad_docs
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(100, 101), (102,), (104, 4), (3,)]
    ):
        input_df, docs_df = docs_df, checkpoint_rows(stage(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert sorted(doc_id for (doc_id,) in rows(docs_df, "doc_id")) == sorted(
            expected_ids
        )
        assert docs_df.dtypes == input_df.dtypes
    assert all(row[3:] == (len(row[1]), *EXTRA_COLUMNS) for row in rows(docs_df))
    assert rows(docs_df.filter("doc_id = 103"), "text") == [(distinct[30][0][:60],)]

    tokenized_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == sorted(expected_ids)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized_rows)


@pytest.mark.parametrize(
    "stage, kept", list(zip(corpus_pipeline.STAGES, [0, 3, 1, 3, 3]))
)
def test_each_stage_handles_null_and_duplicate_rows(spark, folders, stage, kept):
    docs_df = table(spark, [(None,) * 4, (1, "", "en", 0), (1, "", "en", 0)], **COLUMNS)
    assert len(stage[1](spark, docs_df, folders["sf0.001"]).collect()) == kept


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result.columns[:3] == ["doc_id", "token_ids", "n_tokens"]
    assert rows(result) == []
