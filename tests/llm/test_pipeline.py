"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected defects."""

import pytest

import corpus_pipeline
from starweigh.llm import jobs
from starweigh.llm.tables import SCHEMAS
from starweigh.session import create_small_dataframe
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_checked,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

JUNK, COPY, NEAR_COPY, QUOTER, LEAK = range(300, 305)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(spark, folder, docs=(), labels=(), benchmark=()) -> str:
    rows = [(doc_id, text, None, None, None) for doc_id, text in docs]
    for name, table in {
        "documents": rows,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        create_small_dataframe(spark, table, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    def generate_corrupted_text(seed):
        return generate_text(seed, 200).upper().replace(" ", "!!! $$$ ")

    long_text = generate_text(500, 6000)
    question = generate_text(501, 14)
    docs = [
        (n, generate_text(n, 200) if n % 4 else generate_corrupted_text(n))
        for n in range(120)
    ] + [
        (200, long_text),
        (JUNK, generate_corrupted_text(JUNK)),
        (COPY, generate_text(1, 200)),
        (NEAR_COPY, f"{long_text} finis"),
        (
            QUOTER,
            f"{generate_text(502, 200)}<{generate_text(2, 60)}>{generate_text(503, 200)}",
        ),
        (LEAK, f"{generate_text(504, 200)} {question}"),
    ]
    labels = [(n, int(n % 4 > 0), 0) for n in range(120)]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark, folder, docs + edge_case_rows(), labels, [(1, question), (None, None)]
    )


@pytest.fixture(scope="module")
def output(spark, corpus, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, corpus, folder)
    return folder


def read_stage_result(spark, output_dir: str, stage_name: str):
    return VersionedFolder(spark, f"{output_dir}/{stage_name}").latest().read("rows")


def test_each_stage_removes_its_target_defect_and_keeps_clean_rows(spark, output):
    stage_dfs = [read_stage_result(spark, output, name) for name in STAGE_NAMES]
    columns = [field.split()[0] for field in SCHEMAS["documents"].split(", ")]
    assert all(stage_df.columns == columns for stage_df in stage_dfs[:-1])
    clean_ids = {n for n in range(120) if n % 4} | {200, QUOTER}
    remaining_defects = [{COPY, NEAR_COPY, LEAK}, {LEAK}, {LEAK}, set(), set()]
    for stage_df, defect_ids in zip(stage_dfs, remaining_defects, strict=True):
        ids = stage_df.filter("doc_id BETWEEN 0 AND 899").select("doc_id").collect()
        assert {doc_id for (doc_id,) in ids} == clean_ids | defect_ids
    quoting_doc = stage_dfs[2].filter(f"doc_id = {QUOTER}").first()
    assert quoting_doc.text == f"{generate_text(502, 200)}<>{generate_text(503, 200)}"
    assert quoting_doc.n_chars == len(quoting_doc.text)


def test_rerun_reuses_committed_stages(spark, corpus, output, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    packed_df = read_stage_result(spark, output, STAGE_NAMES[-1])
    assert_same_rows(corpus_pipeline.run(spark, corpus, output), packed_df)


def test_tokenizer_change_reruns_only_packing_stage(spark, corpus, output, monkeypatch):
    new_definition = jobs.tokenizer_definition() + "\n"
    monkeypatch.setattr(jobs, "tokenizer_definition", lambda *_: new_definition)
    sequences = corpus_pipeline.write_sequences(spark, corpus, output)
    versions = [
        VersionedFolder(spark, f"{output}/{name}").latest().number
        for name in STAGE_NAMES
    ]
    assert versions == [1, 1, 1, 1, 2]
    packed_df = read_stage_result(spark, output, "packing")
    assert_same_rows(
        sequences.groupBy().sum("n_tokens"), packed_df.groupBy().sum("length").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, corpus, name, stage
):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]
    df = create_small_dataframe(spark, rows, SCHEMAS["documents"])
    docs = with_clashing_columns(
        df, "score", "kept", "spans", "contaminated", "token_ids"
    )
    result = stage(spark, docs, corpus)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
    else:
        # The four texts with no words form one duplicate group; the repeated row forms another.
        n_duplicates = 4 if name == "near_duplicates" else 0
        assert result.columns == docs.columns
        assert len(collect_checked(result)) == len(rows) - n_duplicates


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
