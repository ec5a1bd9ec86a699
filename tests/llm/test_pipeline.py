"""Test that each pipeline stage's output propagates to the final mix. The corpus is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from playlake.llm.corpus import Corpus
from tests.llm.support import random_text

FOOTER = "all rights reserved"
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "n_hit": pa.string(),
    }
)


def write_corpus(
    folder, docs: list[dict], quality_by_id: dict[int, int], benchmark_text: str
) -> str:
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    labels = {
        "doc_id": pa.array(quality_by_id, pa.int64()),
        "quality": pa.array(quality_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    rng = random.Random(17)
    benchmark_text = random_text(rng, 12)
    texts = {doc_id: f"{random_text(rng, 150)}\n{FOOTER}" for doc_id in range(60)}
    texts |= {
        doc_id: "!! ".join(random_text(rng, 80).upper().split())
        for doc_id in range(100, 140)
    }
    texts |= {
        200: texts[1],
        201: f"new {texts[2]}",
        202: f"{random_text(rng, 99)} {benchmark_text}",
        203: None,
        204: "",
    }
    docs = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3], "n_hit": "x"}
        for n, text in texts.items()
    ]
    folder = write_corpus(
        tmp_path,
        [*docs, docs[0]],
        {n: int(n < 100) for n in texts if n < 130},
        benchmark_text,
    )
    stage_inputs = {}

    def capture_stage_input(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, stage_inputs.setdefault(name, docs), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_stage_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, folder).collect()

    input_ids = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_inputs.items()
    }
    assert (
        input_ids["line_dedup"]
        == input_ids["near_duplicates"]
        == [0, *range(60), 200, 201, 202]
    )
    assert input_ids["decontamination"] == [*range(60), 202]
    assert input_ids["mixing"] == [*range(60)]
    assert all(
        df.dtypes == Corpus(spark, folder).read("documents").dtypes
        for df in stage_inputs.values()
    )
    assert all(
        FOOTER not in row.text and (row.n_chars, row.n_hit) == (len(row.text), "x")
        for row in mixed_rows
    )
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        assert (
            abs(
                sum(row.n_words for row in mixed_rows if row.source == source)
                - 9_000 * weight / 8
            )
            <= 128
        )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, "item")).collect()
        == []
    )
