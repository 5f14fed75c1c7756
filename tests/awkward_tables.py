"""Small tables that satisfy the schema constraints while covering as many edge cases as possible.

All names, pages and corrupted texts here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cityvane.schemas import DISTRICT_VARIABLES, FLAGS, HOURS, NOISE_LEVELS
from tests.support import make_hourly_row, make_noise_row, write_table

LARGE_ID = 2**61
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " outer ",
    'a;b,"c"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "ñandú 🌳",
    "null",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/d",
        "NaN",
        "12,5",
        "1e3",
        "+4",
        ".5",
        "5.",
        "7\n",
        "\t7",
        "1.1234567",
        "1234567890123",
        "٣",
    ),
    *(
        " 7 ",
        "-0.005",
        "-0",
        "007.50",
        "9999999999",
        "999999999999.999999",
        "360",
        "337.5",
        "22.499999",
    ),
]
EDGE_CASE_CODES = [None, "", "s/n", " 002 ", "0000000001", "-1", "1.0", "999"]
EDGE_CASE_DATES = [
    ("2024", "2", "30"),
    ("1899", "1", "1"),
    ("02024", " 06", "001"),
    (None, "6", "1"),
    ("2024", "13", "1"),
]
DISTRICTS = ["Alto", "alto", "Alto ", 'Río, "Bajo"', "", "Two\nLines", "Unmapped"]
STATION_IDS = [*range(1, 40), LARGE_ID]
METRIC_CODES = [
    *(("air", code) for code in ("3", "5", "24")),
    *(("weather", code) for code in ("61", "62", "63")),
    *(("noise", level) for level in NOISE_LEVELS),
    *(("district", variable) for variable in DISTRICT_VARIABLES),
]

HEADING_TEMPLATES = [
    '<h2><a href="{link}">{title}</a></h2>',
    "<H2 CLASS=t><A HREF='{link}'>&nbsp;{title}\n </A></H2 >",
    '<h2 id=">">Live: <a data-href="/x" title=\'href="/y"\' href = "{link}"><b>{title}</b></a> <a href=/z>z</h2>',
    "<h2><a href={link}>{title}<!-- <a href=/no></h2> --></a><h3>Next</h3>",
    '<h2><a name="top">{title}</a><a href="{link}">second</a></h2>',
    '<a href="{link}"><h2>{title}</h2></a>',
    '<!-- <h2><a href="{link}">{title}</a></h2> -->',
    "<script>var s = \"<h2><a href='{link}'>{title}</a></h2>\";</script>",
    '<h2><abbr>x</abbr><a href="{link}?a=1&amp;b=2">1 < 2 &lt; {title} &#xF1;&oacute;</a></h2>',
    '<img alt="<h2><a href=/no>no</a></h2>"><h2><a href="{link}"></a></h2>',
    '<h2><a href="">{title}</a></h2><h2><a href="/2024-06-31/x-20240631000000-nt.html">{title}</a></h2>',
]


def _date_range(start: date, count: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(count)]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_metrics() -> list[dict]:
    ranges = {
        "3": (0, 36),
        "24": (None, None),
        "61": (None, 12),
        "62": (5, 5),
        "63": (-5, None),
    }
    rows = []
    for metric_id, (feed, code) in enumerate(METRIC_CODES, 1):
        low, high = (
            bound if bound is None else Decimal(bound)
            for bound in ranges.get(code, (10, 40))
        )
        rows.append(
            dict(
                metric_id=metric_id,
                metric_name=f" µ {code}",
                feed=feed,
                metric_code=code,
                vmin=low,
                vmax=high,
            )
        )
    return rows


def _make_stations(rng: random.Random) -> list[dict]:
    """Generate stations near the prime meridian: a grid, a line at the exact link distance, co-located and random."""
    coords = [
        (column * 100_000, row * 100_000) for column in range(4) for row in range(4)
    ]
    coords += [(-500_000 + 6_000 * step, 150_000 + 8_000 * step) for step in range(8)]
    coords += [(0, 0), (0, 0), (1, 0), (10_001, 100_000)]
    coords += [
        (rng.randrange(-(10**6), 10**6), rng.randrange(-(10**6), 10**6))
        for _ in STATION_IDS[len(coords) :]
    ]
    names = ["Plaza del Albor", "plaza del albor", "Plaza del Albor ", "🌳" * 100, ""]
    return [
        dict(
            station_id=station_id,
            station_name=names[station_id % len(names)],
            district_name=DISTRICTS[station_id % len(DISTRICTS)],
            longitude=Decimal(x).scaleb(-7),
            latitude=Decimal(y).scaleb(-7),
        )
        for station_id, (x, y) in zip(STATION_IDS, coords)
    ]


def _make_station_codes() -> list[dict]:
    numeric_codes = {"1": 1, "2": 2, "3": 2, "4": LARGE_ID, "5": 777}
    codes = dict.fromkeys(("air", "weather", "noise"), numeric_codes) | {
        "district": dict(zip(DISTRICTS, (1, 1, 2, 3, 4, 777)))
    }
    return [
        dict(feed=feed, station_code=code, station_id=station_id)
        for feed in codes
        for code, station_id in codes[feed].items()
    ]


def _make_hourly_feed(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        file_date = rng.choice(
            [date(2024, 5, 27), *_date_range(date(2024, 6, 1), 4), date(2024, 6, 20)]
        )
        feed, code = rng.choice(METRIC_CODES[:6])
        row = make_hourly_row(
            file_date - timedelta(days=_maybe_edge_case(rng, 0, [-1, 1, 10], 0.3)),
            feed=feed,
            file_date=file_date,
        )
        row["estacion"] = _maybe_edge_case(rng, str(rng.randint(1, 5)), EDGE_CASE_CODES)
        row["magnitud"] = _maybe_edge_case(rng, code, EDGE_CASE_CODES)
        row["punto_muestreo"] = _maybe_edge_case(rng, "p", EDGE_CASE_TEXTS, 0.3)
        row["ano"], row["mes"], row["dia"] = _maybe_edge_case(
            rng, (row["ano"], row["mes"], row["dia"]), EDGE_CASE_DATES
        )
        row |= {
            hour: _maybe_edge_case(
                rng, f"{rng.uniform(-20, 73):.1f}", EDGE_CASE_NUMBERS, 0.03
            )
            for hour in HOURS
        }
        row |= {
            flag: _maybe_edge_case(rng, "V", ["N", "v", "V ", "", None])
            for flag in FLAGS
        }
        rows += [row] * _maybe_edge_case(rng, 1, [2])
    return [
        *rows,
        *(
            make_hourly_row(date(2024, 6, 1), value)
            for value in ("999999999999.999999", "-0.005", "99999999.995")
        ),
    ]


def _make_noise_feed(rng: random.Random) -> list[dict]:
    days = [
        date(2024, 3, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 5, 18),
        *_date_range(date(2024, 5, 25), 4),
    ]
    rows = []
    for line_no in rng.sample(range(-50, 10_000), 400):
        row = make_noise_row(
            line_no, rng.choice([*days, date(2024, 6, 14), date(2024, 6, 15)])
        )
        row["nmt"] = _maybe_edge_case(rng, str(rng.randint(1, 5)), EDGE_CASE_CODES)
        row["tipo"] = _maybe_edge_case(
            rng, rng.choice("DENNTT"), ["t", "T ", "", None, 'T;"\n']
        )
        row["anio"], row["mes"], row["dia"] = _maybe_edge_case(
            rng, (row["anio"], row["mes"], row["dia"]), EDGE_CASE_DATES
        )
        for level in NOISE_LEVELS:
            row[level] = _maybe_edge_case(
                rng,
                f"{rng.randint(20, 120)},{rng.choice(['5', '125', '0'])}",
                EDGE_CASE_NUMBERS,
                0.2,
            )
        rows.append(row)
    return rows


def _make_noise_catalog(rng: random.Random) -> list[dict]:
    dates = ["01/02/2003", "1/2/2003", "31/02/2003", " 01/02/2003", "", None]
    rows = [
        dict(
            nmt=_maybe_edge_case(
                rng,
                f"SN-0{rng.randint(1, 7)}",
                [None, "SN-", "7", "ñ🌳- 3", "SN-x"],
                0.2,
            ),
            nombre=rng.choice(EDGE_CASE_TEXTS),
            fecha_alta=rng.choice(dates),
            latitud=_maybe_edge_case(
                rng, round(rng.uniform(20, 20.1), 2), [None, NAN, INFINITY]
            ),
            longitud=_maybe_edge_case(rng, rng.uniform(-31.1, -31), [None, -INFINITY]),
        )
        for _ in range(40)
    ]
    return [*rows, *rows[:3], {}]


def _make_district_responses(rng: random.Random) -> list[dict]:
    edge_case_times = [
        None,
        "2024-06-01T24:00",
        "2024-02-30T01:00",
        "2024-06-01 01:00",
        "2024-06-01T01:00:00",
        5,
    ]
    edge_case_bodies = [
        None,
        "",
        "<html>",
        '{"error": true}',
        '{"hourly": {"time": []}}',
        '{"hourly": {"time": 5}}',
        "[]",
    ]
    rows = []
    for response_id in range(90):
        file_date = rng.choice(
            [date(2024, 5, 27), *_date_range(date(2024, 6, 1), 4), date(2024, 6, 12)]
        )
        start = datetime(2024, 5, 30) + timedelta(hours=rng.randrange(120))
        times = [
            f"{start + timedelta(hours=hour):%Y-%m-%dT%H:%M}" for hour in range(12)
        ]
        hourly = {
            name: [
                _maybe_edge_case(
                    rng, round(rng.uniform(-5, 50), 3), [None, "x", True, [1]]
                )
                for _ in range(rng.choice([0, 5, 12, 14]))
            ]
            for name in rng.sample(DISTRICT_VARIABLES, 5)
        }
        hourly |= {
            "extra": [1],
            "time": [_maybe_edge_case(rng, time, edge_case_times) for time in times],
        }
        body = json.dumps(
            {"hourly": hourly | _maybe_edge_case(rng, {}, [{"snowfall": "none"}])}
        )
        rows.append(
            dict(
                response_id=response_id,
                district=rng.choice(DISTRICTS),
                latitude=rng.choice(
                    [Decimal("0.005"), Decimal("-0.0000001"), Decimal(0)]
                ),
                longitude=rng.choice([Decimal("0.005"), Decimal("-3.5"), Decimal(0)]),
                file_date=file_date,
                body=_maybe_edge_case(
                    rng,
                    body,
                    [*edge_case_bodies, body[:-9], f"{body} x", f"[{body}]"],
                    0.3,
                ),
            )
        )
    return rows


def _make_facts(rng: random.Random) -> list[dict]:
    rows = []
    for metric_id in (1, 2, 3, 4, 5, 6, 7, 15, 99):
        for station_id in (
            [*STATION_IDS, 777]
            if metric_id == 1
            else rng.sample(STATION_IDS[:6], 1 if metric_id == 15 else 4)
        ):
            for day in _date_range(date(2024, 5, 9), 18):
                for _ in range(_maybe_edge_case(rng, 1, [0, 0, 3], 0.3)):
                    hundredths = _maybe_edge_case(
                        rng,
                        rng.randrange(2000, 5000),
                        [0, -150, 3600, 1800, 9_999_999_999],
                        0.05,
                    )
                    measure = Decimal(500 if metric_id == 5 else hundredths).scaleb(-2)
                    rows.append(
                        dict(
                            metric_id=metric_id,
                            station_id=station_id,
                            measure=measure,
                            measure_date=day,
                        )
                    )
    ids = rng.sample(range(LARGE_ID, LARGE_ID + 10**6), len(rows))
    return [row | {"measure_id": measure_id} for row, measure_id in zip(rows, ids)]


def _make_lookups(rng: random.Random) -> list[dict]:
    def sample_coordinate() -> float | None:
        return _maybe_edge_case(
            rng,
            rng.uniform(-0.25, 0.25),
            [None, NAN, INFINITY, 0.0, 0.0, 0.01, 0.005, 55.0],
            0.3,
        )

    days = _date_range(date(2024, 5, 7), 24)
    return [
        dict(
            lookup_id=lookup_id,
            metric_id=rng.choice([1, 1, 2, 15, 8]),
            measure_date=rng.choice(days),
            lat=sample_coordinate(),
            lon=sample_coordinate(),
        )
        for lookup_id in range(400)
    ]


def _make_news_pages(rng: random.Random) -> list[dict]:
    pages = []
    for run_date in (date(2024, 6, 22), date(2024, 6, 23), date(2024, 6, 24)):
        url_templates = {
            "EL_BRUMAL": "https://a.example/{:%Y-%m-%d}/{}.html",
            "ZQD": "https://b.example/x-{:%Y%m%d}0930-{}.html",
        }
        for journal, url_template in (
            url_templates | {"OTHER": url_templates["ZQD"]}
        ).items():
            links = [
                url_template.format(run_date - timedelta(days=story // 6), story % 6)
                for story in range(8)
            ]
            for town in "aabbc":
                stories = [
                    rng.choice(HEADING_TEMPLATES).format(
                        link=rng.choice(links), title=f"Story {rng.randrange(9)}"
                    )
                    for _ in range(12)
                ]
                html = "".join(stories) + f'<h2><a href="{links[0]}">Cut off'
                pages.append(
                    dict(
                        run_date=run_date,
                        page_kind="front",
                        journal=journal,
                        url=f"{journal}/{town}",
                        html=html,
                    )
                )
            for link in rng.choices(links, k=9):
                html = rng.choice(
                    [
                        "<p>None</p>",
                        "<h2> </h2><h2>Second</h2>",
                        f"<h2>\n<em>Lead</em> {len(pages)}&nbsp;<h2>More",
                    ]
                )
                pages.append(
                    dict(
                        run_date=run_date,
                        page_kind="article",
                        journal=journal,
                        url=link,
                        html=html,
                    )
                )
    for page, fetch_id in zip(pages, rng.sample(range(1000), len(pages))):
        page.update(
            fetch_id=fetch_id,
            fetched_at=datetime(2024, 6, 24),
            http_status=_maybe_edge_case(rng, 200, [404, 503, None], 0.25),
        )
        page["html"] = _maybe_edge_case(rng, page["html"], [None])
    return pages


def _make_article(rng: random.Random) -> dict:
    return dict(
        link=rng.choice([None, "", "a", "b"]),
        description=rng.choice(EDGE_CASE_TEXTS),
        journal=rng.choice([None, "A_B_C", "zqd", "ZQD"]),
    )


def _make_titles() -> list[str]:
    return [
        *EDGE_CASE_TEXTS[1:],
        "café",
        "café",
        "CAFÉ",
        "～",
        "long " * 900,
        *(f"Story {n}" for n in range(45)),
    ]


def _make_news_landed(rng: random.Random) -> list[dict]:
    days = [date(2024, 5, 26), date(2024, 5, 27), *_date_range(date(2024, 6, 1), 3)]
    return [
        _make_article(rng)
        | dict(
            file_date=rng.choice(days),
            title=rng.choice([None, "New", *_make_titles()[:25]]),
            autor=rng.choice([None, "x", "y"]),
        )
        for _ in range(300)
    ]


def _make_news_store(rng: random.Random) -> list[dict]:
    days = [date(2024, 4, 2), date(2024, 5, 12), date(2024, 5, 21)]
    scores = [
        None,
        NAN,
        0.0,
        -0.0,
        0.5,
        0.5,
        -0.25,
        1.5,
    ]
    return [
        _make_article(rng)
        | dict(title=title, news_date=rng.choice(days), sentiment=rng.choice(scores))
        for title in _make_titles()
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    tables = {
        "dim_metric": _make_metrics(),
        "dim_station": _make_stations(rng),
        "station_codes": _make_station_codes(),
        "hourly_feed": _make_hourly_feed(rng),
        "noise_feed": _make_noise_feed(rng),
        "noise_catalog": _make_noise_catalog(rng),
        "district_responses": _make_district_responses(rng),
        "fact_measure": _make_facts(rng),
        "map_lookups": _make_lookups(rng),
        "news_pages": _make_news_pages(rng),
        "news_landed": _make_news_landed(rng),
        "news_store": _make_news_store(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
