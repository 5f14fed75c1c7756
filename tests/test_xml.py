"""Tests for reading XML documents that exceed the maximum partition size. All test data is synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cityvane.sources import published
from tests.support import assert_rows_equal, create_isolated_session


def _build_xml_row(station: object, value: str = "1.5", prefix: str = "aq:") -> str:
    children = f"<{prefix}estacion>{station}</{prefix}estacion>\n<{prefix}h01>{value}</{prefix}h01>"
    return f"<{prefix}Dato_Horario>{children}</{prefix}Dato_Horario>"


def _build_xml_document(*content: str) -> bytes:
    root = '<aq:Datos xmlns="urn:example" xmlns:aq="urn:example" xmlns:b="urn:example">'
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{root}{"".join(content)}</aq:Datos>\n'.encode()


def _read_xml(spark, input_dir, max_partition_bytes: int) -> DataFrame:
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    )
    return published.read_hourly_xml(session, str(input_dir))


def _max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("count", [300, 3_000])
def test_partition_size_is_bounded_regardless_of_document_size(spark, tmp_path, count):
    (tmp_path / "air.xml").write_bytes(
        _build_xml_document(*(_build_xml_row(i // 2) for i in range(count)))
    )
    df = _read_xml(spark, tmp_path, 2_003)
    assert_rows_equal(
        df.select("estacion", "h01"), [(str(i // 2), "1.5") for i in range(count)]
    )
    assert _max_partition_rows(df) <= 25


def test_split_read_matches_unsplit_read(spark, tmp_path):
    content = [
        _build_xml_row(1, " 2 "),
        "<aq:Dato_Horario/><!-- <aq:Dato_Horario> --><?note <aq:Dato_Horario/> ?>",
        _build_xml_row("año", "&#49;&amp;", prefix="b:"),
        _build_xml_row("Dato_Horario", "<![CDATA[<3>]]>"),
        "<aq:Dato_Horario note='/>'><aq:h02>4</aq:h02><aq:h01/><aq:v01>V</aq:v01></aq:Dato_Horario\n>",
        f"<aq:Dato_Horarios>{_build_xml_row(5, '<aq:inner>6</aq:inner>')}</aq:Dato_Horarios>",
        _build_xml_row(7, "8<!-- checked -->", prefix=""),
    ]
    (tmp_path / "air.xml").write_bytes(
        b"\xef\xbb\xbf" + _build_xml_document(*content * 10)
    )
    split_df = _read_xml(spark, tmp_path, 500)
    unsplit_rows = _read_xml(spark, tmp_path, 1 << 20).collect()
    assert len(unsplit_rows) == 70
    assert_rows_equal(split_df, unsplit_rows)
    assert _max_partition_rows(split_df) <= 10


@pytest.mark.parametrize(
    "document",
    [
        _build_xml_document(
            _build_xml_row(1) * 9,
            f"<!-- {_build_xml_row(2) * 9} -->",
            _build_xml_row(3),
        ),
        _build_xml_document(
            _build_xml_row(1) * 9,
            _build_xml_row(2, f"<![CDATA[{_build_xml_row(4)}]]>"),
            _build_xml_row(3),
        ),
        _build_xml_document(
            _build_xml_row(1) * 9,
            f"<aq:Dato_Horario>{_build_xml_row(2)}</aq:Dato_Horario>",
            _build_xml_row(3),
        ),
        # Deliberately truncated before the last row's closing tag.
        _build_xml_document(_build_xml_row(1) * 9).rpartition(b"</aq:Dato_Horario>")[0],
    ],
    ids=["comment", "character_data", "nested", "broken_off"],
)
def test_splits_only_at_row_boundaries(spark, tmp_path, document):
    (tmp_path / "air.xml").write_bytes(document)
    assert_rows_equal(
        _read_xml(spark, tmp_path, 300), _read_xml(spark, tmp_path, 1 << 20).collect()
    )


@pytest.mark.parametrize(
    ("encoding", "shared"),
    [("iso-8859-1", True), ("ISO-8859-15", False), ("UTF-16", False)],
)
def test_reads_large_document_with_declared_encoding(spark, tmp_path, encoding, shared):
    (tmp_path / "air.xml").write_text(
        _build_xml_document(_build_xml_row("año") * 30)
        .decode()
        .replace("UTF-8", encoding),
        encoding,
    )
    df = _read_xml(spark, tmp_path, 500)
    assert_rows_equal(df.select("estacion"), [("año",)] * 30)
    assert (_max_partition_rows(df) < 30) == shared


def test_preserves_long_run_of_rows_with_different_namespace_prefix(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityvane.sources.xml._PIECE_BYTES", 1_000)
    (tmp_path / "air.xml").write_bytes(
        _build_xml_document(
            _build_xml_row(1), _build_xml_row(2, prefix="b:") * 50, _build_xml_row(3)
        )
    )
    assert_rows_equal(
        _read_xml(spark, tmp_path, 300).groupBy("estacion").count(),
        [("1", 1), ("2", 50), ("3", 1)],
    )


def test_large_small_and_compressed_documents_are_each_read_once(spark, tmp_path):
    partition_dir = tmp_path / "air feed" / "delivery=7"
    partition_dir.mkdir(parents=True)
    (partition_dir / "large.xml").write_bytes(
        _build_xml_document(_build_xml_row(1) * 200)
    )
    (partition_dir / "bare [1].xml").write_bytes(
        _build_xml_document(_build_xml_row(2, prefix="") * 200)
    )
    (partition_dir / "small.xml").write_bytes(_build_xml_document(_build_xml_row(3)))
    (partition_dir / "packed.xml.gz").write_bytes(
        gzip.compress(_build_xml_document(_build_xml_row(4) * 30), compresslevel=0)
    )
    df = _read_xml(spark, partition_dir.parent, 1_000)
    assert_rows_equal(
        df.groupBy("estacion", "delivery").count(),
        [("1", 7, 200), ("2", 7, 200), ("3", 7, 1), ("4", 7, 30)],
    )
    assert _max_partition_rows(df) == 30
