"""Tests for published files, raw zones, versioned tables, databases and HTTP fetching. All file contents are synthetic."""

from __future__ import annotations

import gzip
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from cityvane.operators import feeds
from cityvane.schemas import text_schema
from cityvane.sources import published
from cityvane.sources.delimited import Dialect, MissingColumnsError, read_by_header
from cityvane.sources.tables import spread
from cityvane.sources.versioned import VersionedTable
from cityvane.sources.web import RetryPolicy, download_files, fetch_urls, http_transport
from cityvane.sources.zones import PREFIX_SETTING, QUOTED_BREAKS_SETTING, raw_files
from tests.support import assert_rows_equal, create_isolated_session

MONDAY = date(2024, 5, 27)
TUESDAY = date(2024, 5, 28)
WEDNESDAY = date(2024, 5, 29)


def _files(directory: Path, contents: dict[str, bytes]) -> list[str]:
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return [str(directory / name) for name in contents]


def test_reads_each_file_using_its_own_header(spark, tmp_path):
    paths = _files(
        tmp_path,
        {
            "plain.csv": b"A;B\n1;2\n",
            "swapped.csv": b'\xef\xbb\xbf"b";extra; A ;\r\n4;x;3;\r\n',
            "packed.csv.gz": gzip.compress(b"B;A\n6;5\n"),
            "short.csv": b"A;B\n7\n",
            "empty.csv": b"",
        },
    )
    df = read_by_header(spark, paths, text_schema("a", "b"), Dialect(";"))
    assert_rows_equal(
        df.select("a", "b"), [("1", "2"), ("3", "4"), ("5", "6"), ("7", None)]
    )


def test_raises_when_any_file_is_missing_a_column(spark, tmp_path):
    paths = _files(tmp_path, {"good.csv": b"a,b\n1,2\n", "bad.csv": b"a,c\n1,2\n"})
    with pytest.raises(MissingColumnsError, match="bad.csv has no column b"):
        read_by_header(spark, paths, text_schema("a", "b"), Dialect())


def test_parses_noise_file_as_latin_1_with_decimal_commas(spark, tmp_path):
    content = (
        "NMT;Año;Mes;Dia;Tipo;LAeq;L1;L10;L50;L90;L99\n03;2024;5;27;ñ;57,4;1;2;3;;n/d\n"
    )
    (path,) = _files(tmp_path, {"noise.csv": content.encode("latin-1")})
    row = feeds.parse_noise_lines(published.read_noise(spark, path)).first()
    assert tuple(row) == (3, "ñ", Decimal("57.4"), 1, 2, 3, None, None, MONDAY)


@pytest.mark.parametrize(
    ("prefix", "declaration"), [("", "xmlns"), ("aire:", "xmlns:aire")]
)
def test_reads_xml_regardless_of_namespace_and_element_order(
    spark, tmp_path, prefix, declaration
):
    def make_element(name: str, content: str) -> str:
        return f"<{prefix}{name}>{content}</{prefix}{name}>"

    record = dict(
        h02="n/d",
        h01=" 1.5 ",
        v01="V",
        dia="27",
        mes="05",
        ano="2024",
        magnitud="3",
        estacion="004",
    )
    rows_xml = "".join(
        make_element(
            "Dato_Horario", "".join(make_element(*child) for child in row.items())
        )
        for row in (record, {})
    )
    document = f'<?xml version="1.0"?><{prefix}Datos {declaration}="urn:example">{rows_xml}</{prefix}Datos>'
    parsed_df = feeds.parse_hourly_lines(
        published.read_hourly_xml(
            spark, *_files(tmp_path, {"air.xml": document.encode()})
        )
    )
    actual_df = parsed_df.select("estacion", "magnitud", "measure_date", "h01", "h02")
    assert_rows_equal(actual_df, [(4, 3, MONDAY, Decimal("1.5"), None), (None,) * 5])


def test_raw_zone_reads_external_files_alongside_its_partitions(spark, tmp_path):
    news_files = raw_files(spark, str(tmp_path), "news")
    news_files.write(
        spark.createDataFrame([{"title": "written"}], news_files.schema), WEDNESDAY
    )
    external_files = {
        "news_2024_05_27.json": b'[\n {"title": "a\\nb", "x": 1},\n {"title": ""}, {}\n]',
        "news_2024_05_28.json": b"[]",
    }
    _files(tmp_path, external_files)
    _files(tmp_path / "news" / "file_date=2024_05_29", {"notes.txt": b"not JSON"})
    assert news_files.days() == [MONDAY, TUESDAY, WEDNESDAY]
    expected = [(MONDAY, "a\nb"), (MONDAY, ""), (MONDAY, None), (WEDNESDAY, "written")]
    assert_rows_equal(news_files.read().select("file_date", "title"), expected)
    assert news_files.read([TUESDAY, date(2024, 6, 1)], required=True).count() == 0
    with pytest.raises(FileNotFoundError):
        news_files.read([date(2024, 6, 1)], required=True)


def test_external_csv_files_support_custom_prefix_and_are_parsed_strictly(
    spark, tmp_path
):
    session = create_isolated_session(
        spark, {f"{PREFIX_SETTING}.district": "by_district"}
    )
    district_files = raw_files(session, str(tmp_path), "district")
    header = ",".join(["time", "district", *district_files.schema.names[2:]])
    _files(
        tmp_path,
        {
            "by_district_2024_05_29.csv": f'{header}\n2024-05-27 03:00:00,Alto,1.5,"12,5",,,,\n'.encode()
        },
    )
    row = district_files.read().first()
    assert (row.file_date, row.district, row.obs_time.hour) == (WEDNESDAY, "Alto", 3)
    assert (row.snowfall, row.snow_depth) == (Decimal("1.5"), None)


def test_large_external_file_is_split_into_multiple_partitions(spark, tmp_path):
    district_files = raw_files(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "64k"}),
        str(tmp_path),
        "district",
    )
    lines = [
        ",".join(district_files.schema.names),
        *(f'"Alto, {n}",2024-05-27T03:00,{n},,,,,' for n in range(10_000)),
    ]
    _files(tmp_path, {"district_2024_05_29.csv": "\n".join(lines).encode()})
    partition_totals = (
        district_files.read().groupBy(spark_partition_id()).sum("snowfall").collect()
    )
    assert len(partition_totals) > 4 and sum(
        total for _, total in partition_totals
    ) == sum(range(10_000))


def test_preserves_newlines_in_row_limited_part_files_and_in_external_files_when_enabled(
    spark, tmp_path
):
    session = create_isolated_session(spark, {QUOTED_BREAKS_SETTING: "true"})
    district_files = replace(
        raw_files(session, str(tmp_path), "district"), rows_per_part=10
    )
    district_files.write(
        session.createDataFrame(
            [{"district": "a\nb"}] * 35, district_files.schema
        ).coalesce(1),
        MONDAY,
    )
    _files(
        tmp_path,
        {
            "district_2024_05_28.csv": f'{",".join(district_files.schema.names)}\n"c\nd"\n'.encode()
        },
    )
    assert len(list(tmp_path.glob("district/*/*.csv"))) == 4
    assert_rows_equal(
        district_files.read().select("district"), [("a\nb",)] * 35 + [("c\nd",)]
    )


class TestVersionedTable:
    @pytest.fixture
    def stored(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path), partition_by="day")
        table.replace(self.rows(spark, (MONDAY, 1), (TUESDAY, 2)))
        return table

    @staticmethod
    def rows(spark, *rows):
        return spark.createDataFrame(rows, "day date, n long")

    def test_merge_rewrites_only_affected_partitions(self, spark, stored):
        for _ in range(2):
            stored.merge(
                self.rows(spark, (TUESDAY, 3), (WEDNESDAY, 4)),
                lambda existing_df, new_df: existing_df.union(new_df),
                "once",
            )
        assert_rows_equal(
            stored.read(), [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3), (WEDNESDAY, 4)]
        )
        assert [path.rpartition("/")[2] for path in stored.superseded()] == [
            f"day={TUESDAY}"
        ]

    def test_failed_write_leaves_table_unchanged_and_can_be_retried(
        self, spark, stored
    ):
        snapshot_df = stored.read()
        new_df = self.rows(spark, (MONDAY, 5), (TUESDAY, 0))
        with pytest.raises(PySparkException):
            stored.append(
                new_df.withColumn("n", (lit(5) / col("n")).cast("long")), "batch"
            )
        assert_rows_equal(stored.read(), [(MONDAY, 1), (TUESDAY, 2)])
        assert [stored.append(new_df, "batch") for _ in range(2)] == [2, 0]
        assert (snapshot_df.count(), stored.read().count()) == (2, 4)

    def test_manifest_retains_only_latest_batch_id_per_stream(self, stored):
        for batch_id in ("week", *(f"stream#{i}" for i in range(20))):
            stored.commit(stored.manifest(), batch_id)
        assert (stored.manifest().version, stored.manifest().batches) == (
            22,
            ["week", "stream#19"],
        )

    def test_commit_with_stale_manifest_fails(self, spark, stored):
        stale_manifest = stored.manifest()
        stored.append(self.rows(spark, (MONDAY, 9)), "faster")
        with pytest.raises(FileExistsError):
            stored.commit(stale_manifest, "slower")


def test_repartitions_only_inputs_that_would_leave_cores_idle(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for name, num_files in (("one", 1), ("many", num_cores)):
        spark.range(0, 200_000, 1, num_files).select(
            xxhash64("id").alias("n")
        ).write.parquet(str(tmp_path / name))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert spread(multi_file_df) is multi_file_df
    assert (
        spread(spark.read.parquet(str(tmp_path / "one"))).rdd.getNumPartitions() > 1
    ) == (num_cores > 3)


def test_fetches_each_url_once_and_records_failures(spark, tmp_path):
    def fake_transport(request):
        (tmp_path / uuid.uuid4().hex).write_text(request["url"])
        if request["url"] == "slow":
            raise TimeoutError("gave up")
        return (200, "page") if request["url"] == "good" else (404, None)

    requests_df = spark.createDataFrame(
        [(url,) for url in ["good"] * 50 + ["slow", "gone", "gone", None]], "url string"
    )
    responses_df = fetch_urls(requests_df, fake_transport, tasks=2)
    for _ in range(2):
        assert_rows_equal(
            responses_df.drop("attempts"),
            [
                ("good", 200, "page", None),
                ("gone", 404, None, None),
                ("slow", None, None, "TimeoutError: gave up"),
            ],
        )
    assert sorted(call_log.read_text() for call_log in tmp_path.iterdir()) == [
        "gone",
        "good",
        "slow",
    ]


@pytest.mark.parametrize(
    ("after_refusal", "busy"), [(True, (3, 200)), (False, (2, 503))]
)
def test_retries_failed_requests_up_to_max_attempts(spark, after_refusal, busy):
    def fake_transport(request):
        if request["attempt"] == 1 or request["url"] == "dead":
            raise TimeoutError
        return 503 if (request["url"], request["attempt"]) == ("busy", 2) else 200, ""

    requests_df = spark.createDataFrame([("slow",), ("busy",), ("dead",)], "url string")
    responses_df = fetch_urls(
        requests_df, fake_transport, RetryPolicy(3, 0, after_refusal)
    ).drop("body", "error")
    assert_rows_equal(
        responses_df, [("slow", 2, 200), ("busy", *busy), ("dead", 3, None)]
    )


def test_download_is_atomic_when_interrupted(spark, tmp_path):
    lines = [b"%d;\xf1\r\n" % i for i in range(400_000)]

    def stream_chunks(request):
        yield from (
            b"".join(lines[offset : offset + 1000])
            for offset in range(0, 300_000, 1000)
        )
        if request["attempt"] == 1 or request["url"] == "broken":
            raise ConnectionError("reset")
        yield b"".join(lines[300_000:])

    requests_df = spark.createDataFrame([("shaky",), ("broken",)], "url string")
    output_dir = tmp_path / "files"
    results_df = download_files(
        requests_df,
        lambda request: (200, stream_chunks(request)),
        str(output_dir),
        ["url"],
        RetryPolicy(pause=0),
    )
    assert_rows_equal(
        results_df,
        [("shaky", 2, 200, None), ("broken", 3, None, "ConnectionError: reset")],
    )
    (part_file,) = output_dir.glob("*/part-*")
    assert part_file.parent.name == "url=shaky" and part_file.read_bytes() == b"".join(
        lines
    )


def test_large_download_is_split_on_record_boundaries(spark, tmp_path):
    dialect = Dialect(";", "ISO-8859-1", quoted_breaks=True)
    output_dir = tmp_path / "files"
    notes = [
        '5" of snow',
        *(["ñ" * 999] * 1000),
        'a "b";\n' * 20_000,
        *(["ñ" * 999] * 4000),
    ]
    escaped_notes = [
        '"' + note.replace('"', '""') + '"' if "\n" in note else note for note in notes
    ]
    body = "".join(
        ["n;note\n", *(f"{n};{note}\n" for n, note in enumerate(escaped_notes))]
    ).encode(dialect.encoding)

    def split_into_parts(request, chunks):
        return dialect.in_parts(chunks, part_bytes=1)

    requests_df = spark.createDataFrame([("notes",)], "url string")
    download_files(
        requests_df,
        lambda request: (200, [body]),
        str(output_dir),
        ["url"],
        divide=split_into_parts,
    )
    part_files = list(output_dir.glob("*/part-*"))
    assert max(path.stat().st_size for path in part_files) < len(body) / 2
    actual_df = read_by_header(
        spark, map(str, part_files), text_schema("n", "note"), dialect
    )
    assert_rows_equal(
        actual_df.select("n", "note"), [(str(n), note) for n, note in enumerate(notes)]
    )


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError):
        http_transport()({"url": f"file://{__file__}"})
