import pytest

import corpus_pipeline
from tests.llm.support import corpus, replace_random_words, random_text
from tests.support import sort_rows, collect_tuples

CLEAN_DOCS = [(n, random_text(n, 150)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (100 + n, random_text(100 + n, 150).upper().replace(" ", "!! ")) for n in range(30)
]
BENCHMARK_ITEM = random_text(999, 30)
RETAINED_DOCS = [
    *CLEAN_DOCS,
    (None, random_text(500, 150)),
    (501, random_text(501, 50_000)),
]
DROPPED_DOCS_BY_STAGE = {
    "quality_classifier": [*LOW_QUALITY_DOCS, (200, None), (201, "")],
    "exact_dedup": [(300, CLEAN_DOCS[0][1]), CLEAN_DOCS[1]],
    "near_dedup": [(301, replace_random_words(CLEAN_DOCS[2][1], 1, 1))],
    "decontamination": [
        (400, f"{random_text(400, 150)} {replace_random_words(BENCHMARK_ITEM, 1, 2)}")
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *((n, 1, 0) for n, _ in CLEAN_DOCS[10:]),
        *((n, 0, 0) for n, _ in LOW_QUALITY_DOCS[10:]),
        (0, None, 0),
        (None, 1, 1),
    ]
    tables = {
        "documents": corpus(
            spark,
            RETAINED_DOCS
            + [row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows],
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


def test_each_stage_drops_expected_docs_and_retained_docs_are_packed(
    spark, source, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, source_dir):
            stage_inputs[name] = (
                docs.columns,
                [row[:2] for row in collect_tuples(docs)],
            )
            return stage(spark, docs, source_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, source).collect()
    for (name, (input_columns, input_rows)), (output_columns, output_rows) in zip(
        stage_inputs.items(), list(stage_inputs.values())[1:]
    ):
        assert output_columns == input_columns
        assert sort_rows(output_rows + DROPPED_DOCS_BY_STAGE[name]) == sort_rows(
            input_rows
        )
    assert {chunk.doc_id for chunk in packed} == {doc_id for doc_id, _ in RETAINED_DOCS}
    assert sum(len(chunk.ids) for chunk in packed) == 4 * sum(
        chunk.doc_tokens for chunk in packed if chunk.start == 0
    )


def test_every_stage_handles_empty_input(spark, source):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), source).count() == 0
