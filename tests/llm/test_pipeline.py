"""End-to-end pipeline tests on a small crawl. All texts and insults are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)
CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 300)]
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 30)} snollop {generate_text(-doc_id - 1000, 9)} grubnick",
    )
    for doc_id in range(300, 330)
]


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    labels = [
        (doc_id, 1, int(doc_id >= 300)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS
    ] + [(None, 1, 1), (100, None, None)]
    return write_tables(
        tmp_path,
        documents=CLEAN_DOCS + TOXIC_DOCS,
        labels=labels,
        benchmark=[(1, ITEM), (2, None)],
    )


def test_each_stage_drops_only_expected_documents(spark, tables, tmp_path):
    injected_rows = [
        (1, f"{generate_text(11, 200)} {PASSAGE}"),
        (2, f"{PASSAGE}\n{generate_text(12, 200)}"),
        (3, PASSAGE),
        (4, f"{generate_text(14)} {ITEM}"),
        (500, CLEAN_DOCS[0][1].replace("a", "A")),
    ]
    docs_df = create_corpus_df(
        spark, [*CLEAN_DOCS, *TOXIC_DOCS, *injected_rows, *make_edge_case_rows()]
    )
    columns = docs_df.columns
    ids = {row.doc_id for row in docs_df.collect()}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows = docs_df.collect()
        dropped_ids[name], ids = ids - {row.doc_id for row in rows}, {
            row.doc_id for row in rows
        }
        assert docs_df.drop("epoch").columns == columns
    assert dropped_ids == {
        "toxicity": {doc_id for doc_id, _ in TOXIC_DOCS},
        "near_dedup": {500, 9002, 9003},
        "substring_dedup": {3},
        "decontamination": {4},
        "mixing": set(),
    }
    assert (2, generate_text(12, 200), None, *CONFLICTING_COLUMNS, 1) in rows
    assert sum(row.doc_id == 9008 for row in rows) == 2


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
