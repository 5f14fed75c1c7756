"""DuckDB SQL fragments shared by the query definitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from cityvane.schemas import DISTRICT_VARIABLES, FLAGS, HOURS, NOISE_LEVELS


def select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list that applies ``build_expr`` to each column and preserves its name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def integer(text: str) -> str:
    """Build an expression that parses a feed value as an integer, or NULL if malformed."""
    return f"CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,9}} *') THEN trim({text})::INTEGER END"


def number(text: str) -> str:
    """Build an expression that parses a feed value as a decimal, or NULL if malformed."""
    pattern = "' *-?[0-9]{1,12}([.][0-9]{1,6})? *'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN trim({text})::DECIMAL(18,6) END"


def json_number(element: str) -> str:
    """Build an expression that parses a JSON array element as a decimal."""
    text = f"({element} ->> '$')"
    return f"if(json_type({element}) = 'VARCHAR', {number(text)}, try_cast({text} AS DECIMAL(18,6)))"


def level(text: str) -> str:
    """Build an expression that parses a noise level, accepting a decimal comma."""
    return number(f"replace({text}, ',', '.')")


def day(year: str, month: str, day_of_month: str) -> str:
    """Build an expression that parses a date from year, month and day string columns."""
    date_text = " || '-' || ".join(map(integer, (year, month, day_of_month)))
    return f"CASE WHEN {integer(year)} BETWEEN 1900 AND 9999 THEN try_strptime({date_text}, '%Y-%m-%d')::DATE END"


def week_end(date_expr: str) -> str:
    """Build an expression for the Sunday that ends the week containing ``date_expr``."""
    return f"(date_trunc('week', {date_expr})::DATE + 6)"


def rounded_ratio(total: str, count: str, precision: int = 18) -> str:
    """Build ``total / count`` using integer arithmetic, rounded half away from zero to two decimal places."""
    scaled_total = f"(abs({total})::DECIMAL(30,6) * 1000000::DECIMAL(7,0))::HUGEINT"
    hundredths = f"sign({total}) * (({scaled_total} + 5000 * {count}) // nullif(10000 * {count}, 0))"
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)::DECIMAL({precision},2)"


def mean(values: str, precision: int = 18) -> str:
    """Build an aggregate expression for the exact mean, rounded to two decimal places."""
    return rounded_ratio(f"sum({values})", f"count({values})", precision)


def mean_or_zero(values: str) -> str:
    """Build an aggregate expression for the mean of a district variable, or 0 if all values are NULL."""
    return f"coalesce({mean(values)}, 0)"


def metric_id(metric: tuple[str, str]) -> str:
    """Build a subquery that looks up a metric ID by feed and metric code."""
    feed, metric_code = metric
    return f"(SELECT min(metric_id) FROM dim_metric WHERE feed = '{feed}' AND metric_code = '{metric_code}')"


DAILY_VALUES = """(
    SELECT metric_id, station_id, measure_date, measure FROM fact_measure
    QUALIFY row_number() OVER (PARTITION BY metric_id, station_id, measure_date ORDER BY measure_id) = 1
)"""

HOURLY_LINES = f"""(
    SELECT feed, file_date, {select_list(["estacion", "magnitud", "ano", "mes", "dia"], integer)}, punto_muestreo,
           {day("ano", "mes", "dia")} AS measure_date, {select_list(HOURS, number)}, {", ".join(FLAGS)}
    FROM hourly_feed
)"""

LINE_MEAN = rounded_ratio(
    "(" + " + ".join(f"{hour}::DECIMAL(24,6)" for hour in HOURS) + ")", "24"
)

HOURLY_READINGS = f"""(
    SELECT feed, file_date, estacion, magnitud, punto_muestreo, measure_date, unnest(range(1, 25))::INTEGER AS hour_no,
           unnest([{", ".join(HOURS)}]) AS reading, unnest([{", ".join(FLAGS)}]) IS NOT DISTINCT FROM 'V' AS is_valid
    FROM {HOURLY_LINES}
)"""

NOISE_LINES = f"""(
    SELECT line_no, {integer("nmt")} AS nmt, {day("anio", "mes", "dia")} AS measure_date, tipo,
           {select_list(NOISE_LEVELS, level)}
    FROM noise_feed
)"""

_RESPONSE_ARRAYS = select_list(
    ["time", *DISTRICT_VARIABLES],
    lambda name: f"json_extract(CASE WHEN json_valid(body) THEN body END, '$.hourly.{name}[*]')",
)

DISTRICT_HOURS = f"""(
    SELECT file_date, district,
           CASE WHEN regexp_full_match(time[i] ->> '$', '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d')
                THEN try_strptime(time[i] ->> '$', '%Y-%m-%dT%H:%M') END AS obs_time,
           {select_list(DISTRICT_VARIABLES, lambda name: json_number(f"{name}[i]"))}
    FROM (SELECT *, unnest(generate_series(1, len(time))) AS i
          FROM (SELECT file_date, district, {_RESPONSE_ARRAYS} FROM district_responses))
)"""


def with_resolved_ids(source: str) -> str:
    """Build a subquery that joins station and metric IDs to air or weather rows, dropping unmatched or undated rows."""
    return f"""(
    SELECT l.*, station_id, metric_id, vmax FROM {source} l
    JOIN station_codes s ON s.feed = l.feed AND station_code = estacion::VARCHAR
    JOIN dim_metric m ON m.feed = l.feed AND metric_code = magnitud::VARCHAR
    WHERE measure_date IS NOT NULL
)"""


def conformed(batch_key: str = "NULL") -> str:
    """Build a subquery for all feeds' facts. ``batch_key``, an expression over ``file_date``, groups district hours."""
    return f"""(
    SELECT batch, c.feed, metric_id, station_id, measure::DECIMAL(18,2) AS measure, measure_date
    FROM (
        SELECT {batch_key} AS batch, feed, estacion::VARCHAR AS station_code, magnitud::VARCHAR AS metric_code,
               {LINE_MEAN} AS measure, measure_date
        FROM {HOURLY_LINES}
        UNION ALL
        SELECT {batch_key}, 'noise', nmt::VARCHAR, unnest({list(NOISE_LEVELS)}),
               round(unnest([{", ".join(NOISE_LEVELS)}])::DECIMAL(24,6), 2), measure_date
        FROM (SELECT *, measure_date AS file_date FROM {NOISE_LINES}) WHERE tipo = 'T'
        UNION ALL
        SELECT {batch_key}, 'district', district, unnest({list(DISTRICT_VARIABLES)}),
               unnest([{", ".join(map(mean_or_zero, DISTRICT_VARIABLES))}]), obs_time::DATE
        FROM {DISTRICT_HOURS} GROUP BY 1, district, obs_time::DATE
    ) c
    LEFT JOIN station_codes s ON s.feed = c.feed AND s.station_code = c.station_code
    LEFT JOIN dim_metric m ON m.feed = c.feed AND m.metric_code = c.metric_code
)"""


IS_VALID_FACT = """coalesce(
    metric_id IS NOT NULL AND measure_date IS NOT NULL AND abs(measure) < 100000000
    AND station_id IN (SELECT station_id FROM dim_station), false)"""

VIOLATED_RULES = """concat_ws(',',
    CASE WHEN metric_id IS NULL THEN 'metric_null' END,
    CASE WHEN station_id IS NULL THEN 'station_null' END,
    CASE WHEN measure IS NULL THEN 'measure_null' END,
    CASE WHEN measure_date IS NULL THEN 'date_null' END,
    CASE WHEN station_id NOT IN (SELECT station_id FROM dim_station) THEN 'station_orphan' END,
    CASE WHEN abs(measure) >= 100000000 THEN 'measure_overflow' END)"""


def upserted(source: str, fields: Iterable[str], order: str) -> str:
    """Build a query for ``news_store`` after upserting ``source``, keeping the latest non-null fields by ``order``."""
    latest_first = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["is_new", *order.split(", ")]
    )
    latest_values = select_list(
        fields,
        lambda name: f"first({name} ORDER BY {latest_first}) FILTER ({name} IS NOT NULL)",
    )
    return f"""
SELECT title, {latest_values}
FROM (SELECT *, false AS is_new FROM news_store UNION ALL BY NAME SELECT *, true AS is_new FROM {source})
WHERE title IS NOT NULL GROUP BY title
"""
