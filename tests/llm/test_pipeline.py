"""Test the pipeline on a synthetic corpus with known data quality issues, and every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction

import pyarrow.parquet as pq

import corpus_pipeline
from nearshelf.llm import queries
from tests.llm.samples import random_text
from tests.llm.test_packing import assert_valid_packing
from tests.rows import make_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string, leads string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def write_tables(output_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    clean = {doc_id: random_text(120, doc_id) for doc_id in range(100, 160)} | {
        160: random_text(20_000, 160)
    }
    toxic = {
        doc_id: f"{random_text(120, doc_id)} blockhead" for doc_id in range(200, 220)
    }
    edge_cases = [
        (1, clean[100]),
        (300, f"{clean[101]} more"),
        (301, f"Write to kim@example.org. {random_text(9, 0)}"),
    ]
    edge_cases += [(2, None), (3, ""), (102, clean[102]), (None, "no id")]
    docs = [
        (*row, None, None, None, "x", "y")
        for row in [*clean.items(), *toxic.items(), *edge_cases]
    ]
    labels = [
        (doc_id, None, int(doc_id in toxic))
        for doc_id in [*range(100, 150), *range(200, 215)]
    ]
    segments = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )

    expected_texts = clean | {
        301: f"Write to <EMAIL>. {random_text(9, 0)}",
        3: "",
        None: "no id",
    }
    assert_valid_packing(
        segments,
        [
            (doc_id, [*tokenizer.encode(text).ids, 0])
            for doc_id, text in expected_texts.items()
        ],
        1024,
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    public_functions = [
        query
        for name, query in getmembers(queries, isfunction)
        if not name.startswith("_")
    ]
    jobs = [query for query in public_functions if query.__module__ == queries.__name__]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(
                    lambda job: job(spark, data_dir).collect(),
                    [corpus_pipeline.run, *jobs],
                )
            )
            == [[]] * 11
        )
