"""Reference SQL (DuckDB dialect) stating what the panel queries return.

Each constant is a complete query over the tables ``monthly_panel``, ``monthly_panel_num`` and
``area_codes``, written independently of the Spark jobs from the definitions of the results, so
that tests can compare the two. Queries whose result is approximate by design have none.
p-values and t quantiles use Simpson's rule on the t density (20,000 intervals; the upper tail
by substitution when ``|t| >= 1``) and bisection, since DuckDB has no distribution functions.
"""

from __future__ import annotations

from panelkit.functions.cells import DECIMAL_PATTERN, INFINITY_PATTERN, NAN_PATTERN, SPECIAL_PATTERN
from panelkit.functions.labels import SERIES_LABELS
from panelkit.schema import KEY_COLUMNS, MONTHS, PANEL_COLUMNS

_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_KEYS = ", ".join(KEY_COLUMNS)
_COLS = ", ".join(PANEL_COLUMNS)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _label(c: str) -> str:
    whens = " ".join(f"WHEN {c} = {_q(k)} THEN {_q(v)}" for k, v in SERIES_LABELS.items())
    return f"CASE {whens} ELSE {c} END"


def _month_cell(m: str) -> str:
    return f"CASE WHEN {_trim(m)} IN ('', 'NA') THEN NULL ELSE {_trim(m)} END AS {m}"


_LOAD = (
    "load AS (SELECT "
    + ", ".join(f"{_trim(c)} AS {c}" for c in ("sa", "naics_sector", "series", "geo"))
    + ", CAST(year AS INTEGER) AS year, "
    + ", ".join(_month_cell(m) for m in MONTHS)
    + " FROM monthly_panel)"
)
_LOAD_NUM = (
    "load_num AS (SELECT "
    + ", ".join(f"{_trim(c)} AS {c}" for c in ("sa", "naics_sector", "series", "geo"))
    + ", CAST(year AS INTEGER) AS year, "
    + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MONTHS)
    + " FROM monthly_panel_num)"
)
_AREAS = (
    f"areas AS (SELECT {_trim('geo')} AS geo, area_name, area_type, "
    f"{_trim('parent_geo')} AS parent_geo FROM area_codes)"
)
_LEAF = "leaf AS (SELECT geo FROM areas WHERE area_type IN ('state', 'district'))"


def _scope(src: str, sector: bool = True, sa: str = "'U'") -> str:
    cond = f"sa IN ({sa}) AND year BETWEEN 2021 AND 2024 AND geo IN (SELECT geo FROM leaf)"
    if sector:
        cond += " AND naics_sector = 'TOTAL'"
    return f"SELECT * FROM {src} WHERE {cond}"


_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in PANEL_COLUMNS)
_TEXT_SPECIAL = " OR ".join(f"regexp_matches({m}, {_q(SPECIAL_PATTERN)})" for m in MONTHS)
_NUM_SPECIAL = " OR ".join(f"isnan({m}) OR isinf({m})" for m in MONTHS)


def _cells(src: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {_KEYS}, '{m}' AS month, {i} AS month_num, {m} AS cell FROM {src}"
        for i, m in enumerate(MONTHS, start=1)
    )


def _long(cells: str, value: str, where: str) -> str:
    return (
        f"SELECT {_KEYS}, month, {value} AS count, make_date(year, month_num, 1) AS date, "
        f"{_label('series')} AS series_label FROM {cells} WHERE {where}"
    )


def _text_chain(sector: bool = True, suffix: str = "", sa: str = "'U'") -> list[str]:
    return [
        f"scoped{suffix} AS ({_scope('load', sector, sa)})",
        f"dist{suffix} AS (SELECT DISTINCT * FROM scoped{suffix})",
        f"clean{suffix} AS (SELECT * FROM dist{suffix} WHERE {_PRESENT} AND NOT ({_TEXT_SPECIAL}))",
        f"cells{suffix} AS ({_cells('clean' + suffix)})",
        f"long{suffix} AS ("
        + _long(f"cells{suffix}", "CAST(cell AS DOUBLE)", f"regexp_matches(cell, {_q(DECIMAL_PATTERN)})")
        + ")",
    ]


_BASE = [_LOAD, _AREAS, _LEAF] + _text_chain()
_NUM_BASE = [
    _LOAD_NUM,
    _AREAS,
    _LEAF,
    f"scoped_num AS ({_scope('load_num')})",
    "dist_num AS (SELECT DISTINCT * FROM scoped_num)",
    f"clean_num AS (SELECT * FROM dist_num WHERE {_PRESENT} AND NOT ({_NUM_SPECIAL}))",
    f"cells_num AS ({_cells('clean_num')})",
    f"long_num AS ({_long('cells_num', 'cell', 'TRUE')})",
]


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _rows(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


# Student t helpers as correlated scalar subqueries over the row's own columns; ``_N`` is the
# (even) number of Simpson intervals.
_N = 20000
def _t_cdf_half(x: str, df: str) -> str:
    """Integral of the t density from 0 to ``x`` (x >= 0) by Simpson's rule."""
    dens = (
        f"exp(lgamma(({df} + 1) / 2.0) - lgamma({df} / 2.0) - 0.5 * ln({df} * pi()) "
        f"- ({df} + 1) / 2.0 * ln(1 + power(i * ({x}) / {_N}.0, 2) / {df}))"
    )
    weight = f"CASE WHEN i = 0 OR i = {_N} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return f"(SELECT ({x}) / {_N}.0 / 3.0 * sum({weight} * {dens}) FROM range({_N} + 1) r(i))"


def _t_upper_tail(x: str, df: str) -> str:
    """Integral of the t density from ``x`` (x > 0) to infinity, substituting ``u = x / s``.

    Integrating over ``u`` in ``(0, 1]`` keeps the relative precision of very small tails.
    """
    u = f"(i / {_N}.0)"
    dens = (
        f"exp(lgamma(({df} + 1) / 2.0) - lgamma({df} / 2.0) - 0.5 * ln({df} * pi()) "
        f"- ({df} + 1) / 2.0 * ln(1 + power(({x}) / {u}, 2) / {df})) * ({x}) / power({u}, 2)"
    )
    weight = f"CASE WHEN i = {_N} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return (
        f"(SELECT 1 / {_N}.0 / 3.0 * sum({weight} * {dens}) FROM range(1, {_N} + 1) r(i))"
    )


def _t_two_sided(t: str, df: str) -> str:
    return (
        f"(CASE WHEN abs({t}) < 1 THEN 1 - 2 * {_t_cdf_half(f'abs({t})', df)} "
        f"ELSE 2 * {_t_upper_tail(f'abs({t})', df)} END)"
    )


def _percentiles(c: str) -> str:
    return f"quantile_cont({c}, [0.25, 0.5, 0.75])"


# --- panels -----------------------------------------------------------------------------------

PANEL_LOAD_SQL = _with([_LOAD], "SELECT * FROM load")
CLEAN_PANEL_SQL = _with(_BASE, "SELECT * FROM clean")
LONG_PANEL_SQL = _with(_BASE, "SELECT * FROM long")
CONSOLIDATED_EXPORT_SQL = _with(
    _BASE,
    "SELECT date AS filing_date, year, month, geo AS location, series AS filing_type, "
    "series_label AS filing_type_label, "
    "CASE WHEN starts_with(series, 'BF_') THEN 'formation' ELSE 'application' END AS formation_status, "
    "TRY_CAST(trunc(count) AS INTEGER) AS count FROM long",
)
CLEAN_PANEL_PREVIEW_SQL = _with(_BASE, f"SELECT * FROM clean ORDER BY {_COLS} LIMIT 6")
DISTINCT_SERIES_SQL = _with(_BASE, "SELECT DISTINCT series FROM clean")
DISTINCT_AREAS_SQL = _with(_BASE, "SELECT DISTINCT geo FROM clean")
NUMERIC_CLEAN_PANEL_SQL = _with(_NUM_BASE, "SELECT * FROM clean_num")
NUMERIC_LONG_PANEL_SQL = _with(_NUM_BASE, "SELECT * FROM long_num")
COMBINED_LONG_PANEL_SQL = _with(
    _BASE + _NUM_BASE[:1] + _NUM_BASE[3:],
    "SELECT *, 'text' AS delivery FROM long UNION ALL SELECT *, 'number' AS delivery FROM long_num",
)

# --- quality ----------------------------------------------------------------------------------


def _audit(src: str, text: bool) -> str:
    parts = []
    for pos, c in enumerate(PANEL_COLUMNS, start=1):
        if c in MONTHS:
            nan = f"regexp_matches({c}, {_q(NAN_PATTERN)})" if text else f"isnan({c})"
            inf = f"regexp_matches({c}, {_q(INFINITY_PATTERN)})" if text else f"isinf({c})"
            parts.append(
                f"SELECT '{c}' AS column_name, {pos} AS column_position, "
                f"count(*) FILTER (WHERE {c} IS NULL OR {nan}) AS n_missing, "
                f"count(*) FILTER (WHERE {nan}) AS n_nan, count(*) FILTER (WHERE {inf}) AS n_infinite FROM {src}"
            )
        else:
            parts.append(
                f"SELECT '{c}' AS column_name, {pos} AS column_position, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing, CAST(0 AS BIGINT) AS n_nan, "
                f"CAST(0 AS BIGINT) AS n_infinite FROM {src}"
            )
    return _rows(parts)


PANEL_QUALITY_AUDIT_SQL = _with(_BASE, _audit("dist", text=True))
NUMERIC_PANEL_AUDIT_SQL = _with(_NUM_BASE, _audit("dist_num", text=False))
RAW_DUPLICATE_COUNT_SQL = _with(
    [_LOAD],
    "SELECT n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_duplicates FROM "
    "(SELECT (SELECT count(*) FROM load) AS n_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM load)) AS n_distinct_rows)",
)
CLEANING_STAGE_COUNTS_SQL = _with(
    _BASE,
    _rows(
        [
            "SELECT 'raw' AS stage, 1 AS stage_order, (SELECT count(*) FROM load) AS n_rows",
            "SELECT 'in_scope', 2, (SELECT count(*) FROM scoped)",
            "SELECT 'distinct', 3, (SELECT count(*) FROM dist)",
            "SELECT 'complete', 4, (SELECT count(*) FROM clean)",
            "SELECT 'unpivoted', 5, (SELECT 12 * count(*) FROM clean)",
            "SELECT 'long', 6, (SELECT count(*) FROM long)",
        ]
    ),
)
UNREADABLE_MONTH_CELLS_SQL = _with(
    _BASE,
    _rows(
        [
            f"SELECT '{m}' AS month, {i} AS month_num, count(*) AS n_cells, "
            f"count(*) FILTER (WHERE NOT regexp_matches({m}, {_q(DECIMAL_PATTERN)})) AS n_unreadable FROM clean"
            for i, m in enumerate(MONTHS, start=1)
        ]
    ),
)
_NULL_KEY = " OR ".join(f"{c} IS NULL" for c in KEY_COLUMNS)
_NULL_MONTH = " OR ".join(f"{m} IS NULL" for m in MONTHS)
DROPPED_ROW_REASONS_SQL = _with(
    _BASE,
    _rows(
        [
            f"SELECT 'null_key' AS reason, count(*) FILTER (WHERE {_NULL_KEY}) AS n_rows FROM dist",
            f"SELECT 'missing_month', count(*) FILTER (WHERE NOT ({_NULL_KEY}) AND ({_NULL_MONTH})) FROM dist",
            f"SELECT 'special_month', count(*) FILTER (WHERE NOT ({_NULL_KEY}) AND NOT ({_NULL_MONTH}) "
            f"AND ({_TEXT_SPECIAL})) FROM dist",
        ]
    ),
)
DUPLICATE_KEY_CONFLICTS_SQL = _with(
    _BASE,
    f"SELECT {_KEYS}, count(*) AS n_versions, CAST(sum(copies) AS BIGINT) AS n_rows FROM "
    f"(SELECT {_COLS}, count(*) AS copies FROM scoped GROUP BY ALL) GROUP BY {_KEYS} HAVING count(*) >= 2",
)


def _summary(src: str, columns: list[tuple[str, str, str | None]]) -> str:
    parts = []
    for pos, (c, dtype, num) in enumerate(columns, start=1):
        head = (
            f"SELECT '{c}' AS column_name, {pos} AS column_position, '{dtype}' AS data_type, "
            f"count(*) AS n_values, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
        )
        if num is None:
            stats = ", ".join(
                f"CAST(NULL AS DOUBLE) AS {n}"
                for n in ("min_value", "q1", "median_value", "mean_value", "q3", "max_value")
            )
        else:
            stats = (
                f"CAST(min({num}) AS DOUBLE) AS min_value, quantile_cont({num}, 0.25) AS q1, "
                f"quantile_cont({num}, 0.5) AS median_value, avg({num}) AS mean_value, "
                f"quantile_cont({num}, 0.75) AS q3, CAST(max({num}) AS DOUBLE) AS max_value"
            )
        parts.append(head + stats + f" FROM {src}")
    return _rows(parts)


RAW_COLUMN_SUMMARY_SQL = _with(
    [_LOAD],
    _summary(
        "load",
        [(c, "int" if c == "year" else "string", "CAST(year AS DOUBLE)" if c == "year" else None)
         for c in PANEL_COLUMNS],
    ),
)
_LONG_TYPES = [
    ("sa", "string", None), ("naics_sector", "string", None), ("series", "string", None),
    ("geo", "string", None), ("year", "int", "CAST(year AS DOUBLE)"), ("month", "string", None),
    ("count", "double", "count"), ("date", "date", "CAST(date - DATE '1970-01-01' AS DOUBLE)"),
    ("series_label", "string", None),
]
LONG_COLUMN_SUMMARY_SQL = _with(_BASE, _summary("long", _LONG_TYPES))
LONG_MISSING_COUNTS_SQL = _with(
    _BASE,
    _rows(
        [
            f"SELECT '{c}' AS column_name, {pos} AS column_position, count(*) FILTER (WHERE {c} IS NULL"
            + (" OR isnan(count)" if c == "count" else "")
            + ") AS n_missing FROM long"
            for pos, (c, _, _) in enumerate(_LONG_TYPES, start=1)
        ]
    ),
)

# --- questions --------------------------------------------------------------------------------


def _top(series: str, name: str) -> str:
    return (
        f"SELECT geo, sum(count) AS {name} FROM long WHERE series = '{series}' "
        f"GROUP BY geo ORDER BY {name} DESC, geo LIMIT 10"
    )


TOP_AREAS_BY_RECORDS_SQL = _with(
    _BASE, "SELECT geo, count(*) AS n FROM long GROUP BY geo ORDER BY n DESC, geo LIMIT 10"
)
TOP_AREAS_BY_APPLICATIONS_SQL = _with(_BASE, _top("BA_BA", "total_apps"))
TOP_AREAS_BY_FORMATIONS_SQL = _with(_BASE, _top("BF_SBF8Q", "total_forms"))
TOP_AREAS_RANKED_SQL = _with(
    _BASE,
    f"SELECT geo, total_apps, CAST(row_number() OVER (ORDER BY total_apps, geo) AS INTEGER) AS rank_asc "
    f"FROM ({_top('BA_BA', 'total_apps')})",
)


def _annual(series: str, name: str) -> str:
    return f"SELECT year, sum(count) AS {name} FROM long WHERE series = '{series}' GROUP BY year"


ANNUAL_APPLICATIONS_SQL = _with(_BASE, _annual("BA_BA", "total_applications"))
ANNUAL_FORMATIONS_SQL = _with(_BASE, _annual("BF_SBF8Q", "total_formations"))


def _area_stats(where: str, keys: str) -> str:
    return (
        f"SELECT {keys}, count(DISTINCT geo) AS n_states, sum(count) AS total_us, avg(count) AS mean_state, "
        f"quantile_cont(count, 0.5) AS median_state, stddev_samp(count) AS sd_state, "
        f"quantile_cont(count, 0.25) AS q1_state, quantile_cont(count, 0.75) AS q3_state, "
        f"quantile_cont(count, 0.75) - quantile_cont(count, 0.25) AS iqr_state, "
        f"min(count) AS min_state, max(count) AS max_state FROM long WHERE {where} GROUP BY {keys}"
    )


APPLICATIONS_AREA_STATS_SQL = _with(_BASE, _area_stats("series = 'BA_BA'", "year, month"))
FORMATIONS_AREA_STATS_SQL = _with(_BASE, _area_stats("series = 'BF_SBF8Q'", "year, month"))
SERIES_AREA_STATS_SQL = _with(_BASE, _area_stats("TRUE", "series, year, month"))


def _year_stats(where: str, keys: str) -> str:
    t = "total"
    return (
        f"SELECT {keys}, avg({t}) AS mean_monthly, quantile_cont({t}, 0.5) AS median_monthly, "
        f"stddev_samp({t}) AS sd_monthly, min({t}) AS min_monthly, quantile_cont({t}, 0.25) AS q1_monthly, "
        f"quantile_cont({t}, 0.75) AS q3_monthly, "
        f"quantile_cont({t}, 0.75) - quantile_cont({t}, 0.25) AS iqr_monthly, max({t}) AS max_monthly "
        f"FROM (SELECT {keys}, date, sum(count) AS total FROM long WHERE {where} GROUP BY {keys}, date) "
        f"GROUP BY {keys}"
    )


APPLICATIONS_YEAR_STATS_SQL = _with(_BASE, _year_stats("series = 'BA_BA'", "year"))
FORMATIONS_YEAR_STATS_SQL = _with(_BASE, _year_stats("series = 'BF_SBF8Q'", "year"))
SERIES_YEAR_STATS_SQL = _with(_BASE, _year_stats("TRUE", "series, year"))


def _monthly(series: str, name: str) -> str:
    return (
        f"SELECT year, month, CAST(month(date) AS INTEGER) AS month_num, sum(count) AS {name} "
        f"FROM long WHERE series = '{series}' GROUP BY year, month, date"
    )


MONTHLY_APPLICATIONS_SQL = _with(_BASE, _monthly("BA_BA", "total_applications"))
MONTHLY_FORMATIONS_SQL = _with(_BASE, _monthly("BF_SBF8Q", "total_formations"))
_FILING = "SELECT series_label, sum(count) AS total_filings FROM long GROUP BY series_label"
FILING_TYPE_TOTALS_SQL = _with(_BASE, _FILING + " ORDER BY total_filings DESC, series_label")
FILING_TYPES_RANKED_SQL = _with(
    _BASE,
    "SELECT series_label, total_filings, "
    "CAST(row_number() OVER (ORDER BY total_filings, series_label) AS INTEGER) AS rank_asc "
    f"FROM ({_FILING})",
)


def _yoy(src: str, keys: str) -> str:
    return (
        f"SELECT {keys}, year, total, 100 * (total - prev) / nullif(prev, 0) AS yoy_change_pct FROM "
        f"(SELECT *, lag(total) OVER (PARTITION BY {keys} ORDER BY year) AS prev FROM "
        f"(SELECT {keys}, year, sum(count) AS total FROM {src} GROUP BY {keys}, year))"
    )


YEAR_OVER_YEAR_SQL = _with(
    _BASE + ["yoy_src AS (SELECT * FROM long WHERE series IN ('BA_BA', 'BF_SBF8Q'))"],
    _yoy("yoy_src", "series") + " ORDER BY series, year",
)
SERIES_YEAR_OVER_YEAR_SQL = _with(_BASE, _yoy("long", "series"))
# National monthly totals per series with the change from the preceding calendar month.
SERIES_MONTH_OVER_MONTH_SQL = _with(
    _BASE,
    "SELECT series, date, total, prev_total, 100 * (total - prev_total) / nullif(prev_total, 0) "
    "AS mom_change_pct FROM (SELECT series, date, total, CASE WHEN lag(date) OVER w = "
    "CAST(date - INTERVAL 1 MONTH AS DATE) THEN lag(total) OVER w END AS prev_total FROM "
    "(SELECT series, date, sum(count) AS total FROM long GROUP BY series, date) "
    "WINDOW w AS (PARTITION BY series ORDER BY date))",
)
# National monthly totals per series with the sum over the trailing twelve calendar months,
# null unless all twelve months of the span are present.
SERIES_TRAILING_TOTALS_SQL = _with(
    _BASE,
    "SELECT series, date, total, months_covered, CASE WHEN months_covered = 12 THEN span_total END "
    "AS trailing_total FROM (SELECT series, date, total, count(*) OVER w AS months_covered, "
    "sum(total) OVER w AS span_total FROM (SELECT series, date, sum(count) AS total FROM long "
    "GROUP BY series, date) WINDOW w AS (PARTITION BY series ORDER BY year(date) * 12 + month(date) "
    "RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))",
)
# Per area and series, a least-squares line through the monthly totals against the number of
# months since January 2000: slope = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2), r2 = cov^2 / (var_x * var_y),
# r2 = 1 for a constant series and both null with a single month.
AREA_TRENDS_SQL = _with(
    _BASE,
    "SELECT geo, series, n AS n_months, mean AS mean_monthly, slope AS slope_per_month, r2, "
    "100.0 * slope / nullif(mean, 0) AS slope_pct_of_mean FROM "
    "(SELECT geo, series, count(*) AS n, avg(total) AS mean, "
    "CASE WHEN count(*) > 1 THEN CASE WHEN min(total) = max(total) OR regr_r2(total, x) < 1e-20 THEN 0.0 ELSE regr_slope(total, x) END END AS slope, "
    "CASE WHEN count(*) > 1 THEN CASE WHEN min(total) = max(total) THEN 1.0 WHEN regr_r2(total, x) < 1e-20 THEN 0.0 ELSE regr_r2(total, x) END END AS r2 "
    "FROM (SELECT geo, series, date, sum(count) AS total, "
    "CAST((year(date) - 2000) * 12 + month(date) - 1 AS DOUBLE) AS x FROM long "
    "GROUP BY geo, series, date) GROUP BY geo, series)",
)
AREA_YEAR_OVER_YEAR_SQL = _with(_BASE, _yoy("long", "geo, series"))


def _trend(series: str, name: str) -> str:
    return f"SELECT date, sum(count) AS {name} FROM long WHERE series = '{series}' GROUP BY date"


def _quarterly(trend: str, value: str, names: tuple[str, str, str], keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return (
        f"SELECT {k}CAST(year(date) AS INTEGER) AS year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, "
        f"avg({value}) AS {names[0]}, min({value}) AS {names[1]}, max({value}) AS {names[2]} "
        f"FROM ({trend}) GROUP BY ALL"
    )


APPLICATIONS_TREND_SQL = _with(_BASE, _trend("BA_BA", "total_applications"))
HIGH_PROPENSITY_TREND_SQL = _with(_BASE, _trend("BA_HBA", "total_hba"))
FORMATIONS_TREND_SQL = _with(_BASE, _trend("BF_SBF8Q", "total_formations"))
APPLICATIONS_QUARTERLY_SQL = _with(
    _BASE,
    _quarterly(_trend("BA_BA", "total_applications"), "total_applications",
               ("avg_applications", "min_applications", "max_applications")),
)
HIGH_PROPENSITY_QUARTERLY_SQL = _with(
    _BASE,
    _quarterly(_trend("BA_HBA", "total_hba"), "total_hba", ("avg_highprop", "min_highprop", "max_highprop")),
)
FORMATIONS_QUARTERLY_SQL = _with(
    _BASE,
    _quarterly(_trend("BF_SBF8Q", "total_formations"), "total_formations",
               ("avg_formations", "min_formations", "max_formations")),
)
SERIES_QUARTERLY_SQL = _with(
    _BASE,
    _quarterly("SELECT series, date, sum(count) AS total FROM long GROUP BY series, date", "total",
               ("avg_total", "min_total", "max_total"), keys="series"),
)
LATEST_MONTH_SQL = _with(
    _BASE,
    "SELECT latest_date, strftime(latest_date, '%B %Y') AS month_year_long, "
    "strftime(latest_date, '%b %Y') AS month_year_short FROM (SELECT max(date) AS latest_date FROM long)",
)

# --- comparisons ------------------------------------------------------------------------------

_GROUPS = [
    "apps AS (SELECT geo, sum(count) AS total_apps FROM long WHERE series = 'BA_BA' GROUP BY geo)",
    "groups AS (SELECT geo, total_apps, CASE WHEN total_apps >= (SELECT median(total_apps) FROM apps) "
    "THEN 'High_BA' ELSE 'Lower_BA' END AS \"group\" FROM apps)",
]
_COMPARE = _GROUPS + [
    "forms AS (SELECT geo, avg(count) AS mean_monthly_form FROM long WHERE series = 'BF_SBF8Q' GROUP BY geo)",
    "compare AS (SELECT g.geo, g.total_apps, g.\"group\", f.mean_monthly_form "
    "FROM groups g JOIN forms f ON g.geo = f.geo)",
]
AREA_COMPARISON_SQL = _with(_BASE + _COMPARE, "SELECT * FROM compare")
AREA_GROUP_SUMMARY_SQL = _with(
    _BASE + _COMPARE,
    'SELECT "group", count(*) AS n, avg(mean_monthly_form) AS mean_form, '
    'stddev_samp(mean_monthly_form) AS sd_form FROM compare GROUP BY "group"',
)


def _welch(src: str, value: str, keys: str) -> list[str]:
    """CTEs ``moments``, ``stats`` and ``welch`` of a Welch test per ``keys``.

    ``welch`` reads the 97.5% t quantile from a CTE ``crit`` placed before it.
    """
    k = f"{keys}, " if keys else ""
    by = f"GROUP BY {keys}" if keys else ""
    join = " AND ".join(f"b.{c.strip()} = s.{c.strip()}" for c in keys.split(",")) if keys else "TRUE"
    return [
        f"moments AS (SELECT {k}"
        f"count({value}) FILTER (WHERE \"group\" = 'High_BA') AS n1, "
        f"count({value}) FILTER (WHERE \"group\" = 'Lower_BA') AS n2, "
        f"avg({value}) FILTER (WHERE \"group\" = 'High_BA') AS mean1, "
        f"avg({value}) FILTER (WHERE \"group\" = 'Lower_BA') AS mean2, "
        f"var_samp({value}) FILTER (WHERE \"group\" = 'High_BA') AS v1, "
        f"var_samp({value}) FILTER (WHERE \"group\" = 'Lower_BA') AS v2 FROM {src} {by})",
        "stats AS (SELECT *, CASE WHEN n1 >= 2 AND n2 >= 2 AND (v1 > 0 OR v2 > 0) "
        "THEN sqrt(v1 / n1 + v2 / n2) END AS se, "
        "CASE WHEN n1 >= 2 AND n2 >= 2 AND (v1 > 0 OR v2 > 0) THEN "
        "power(v1 / n1 + v2 / n2, 2) / (power(v1 / n1, 2) / (n1 - 1) + power(v2 / n2, 2) / (n2 - 1)) "
        "END AS dof FROM moments)",
        "welch AS (SELECT s.*, (s.mean1 - s.mean2) / s.se AS t, "
        "(SELECT (lo + hi) / 2 FROM crit b WHERE " + join + ") AS tq FROM stats s)",
    ]


def _welch_sql(ctes: list[str], src: str, value: str, keys: str, head: str) -> str:
    k = f"{keys}, " if keys else ""
    w = _welch(src, value, keys)
    mid = "(lo + hi) / 2"
    recursive = (
        f"crit AS (WITH RECURSIVE b(step, {k}lo, hi, dof) AS ("
        f"SELECT 0, {k}0.0::DOUBLE, 1000.0::DOUBLE, dof FROM stats WHERE dof IS NOT NULL "
        f"UNION ALL SELECT step + 1, {k}"
        f"CASE WHEN {_t_two_sided(mid, 'dof')} > 0.05 THEN {mid} ELSE lo END, "
        f"CASE WHEN {_t_two_sided(mid, 'dof')} > 0.05 THEN hi ELSE {mid} END, dof "
        f"FROM b WHERE step < 60) SELECT * FROM b WHERE step = 60)"
    )
    body = (
        f"SELECT {head}n1, n2, mean1, mean2, t, dof AS df, {_t_two_sided('t', 'dof')} AS p_value, "
        "mean1 - mean2 - tq * se AS ci_low, mean1 - mean2 + tq * se AS ci_high FROM welch"
    )
    return _with(ctes + w[:2] + [recursive, w[2]], body)


AREA_WELCH_TEST_SQL = _welch_sql(
    _BASE + _COMPARE, "compare", "mean_monthly_form", "", "'High_BA' AS group1, 'Lower_BA' AS group2, "
)
FORMATION_SERIES_WELCH_TESTS_SQL = _welch_sql(
    _BASE
    + _GROUPS
    + [
        "fmeans AS (SELECT l.series, l.geo, avg(l.count) AS mean_monthly, g.\"group\" FROM long l "
        "JOIN groups g ON l.geo = g.geo WHERE starts_with(l.series, 'BF_') GROUP BY l.series, l.geo, g.\"group\")"
    ],
    "fmeans",
    "mean_monthly",
    "series",
    "series, ",
)

_PERIOD = "CASE WHEN year <= 2022 THEN 'EarlyPost_2021_2022' ELSE 'LaterPost_2023_2024' END"
_PERIODS = [
    f"periods AS (SELECT date, year, sum(count) AS total_apps, {_PERIOD} AS period FROM long "
    "WHERE series = 'BA_BA' GROUP BY date, year)"
]
_SERIES_PERIODS = [
    f"speriods AS (SELECT series, date, year, sum(count) AS total, {_PERIOD} AS period FROM long "
    "GROUP BY series, date, year)"
]
PERIOD_TOTALS_SQL = _with(_BASE + _PERIODS, "SELECT * FROM periods")


def _anova(src: str, value: str, keys: str, head: str) -> str:
    k = f"{keys}, " if keys else ""
    by = f"GROUP BY {keys}" if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return (
        "SELECT " + head + "df_between, df_within, ss_between, ss_within, "
        "CASE WHEN df_between > 0 THEN ss_between / df_between END AS ms_between, "
        "CASE WHEN df_within > 0 THEN ss_within / df_within END AS ms_within, f, "
        "CASE WHEN f IS NOT NULL THEN " + _t_two_sided("sqrt(f)", "df_within") + " END AS p_value FROM ("
        "SELECT *, CASE WHEN df_between > 0 AND df_within > 0 AND ss_within > 0 THEN "
        "(ss_between / df_between) / (ss_within / df_within) END AS f FROM ("
        f"SELECT {k}count(*) - 1 AS df_between, CAST(sum(n) - count(*) AS BIGINT) AS df_within, "
        "sum(n * power(m - grand, 2)) AS ss_between, sum(ss) AS ss_within FROM ("
        f"SELECT *, sum(n * m) OVER ({part}) / sum(n) OVER ({part}) AS grand FROM ("
        f"SELECT {k}period, count(*) AS n, avg({value}) AS m, "
        f"var_pop({value}) * count(*) AS ss FROM {src} GROUP BY {k}period)) {by}))"
    )


PERIOD_ANOVA_SQL = _with(_BASE + _PERIODS, _anova("periods", "total_apps", "", ""))
SERIES_PERIOD_ANOVA_SQL = _with(_BASE + _SERIES_PERIODS, _anova("speriods", "total", "series", "series, "))


def _fences(src: str, value: str, keys: str) -> str:
    return (
        f"fences AS (SELECT {keys}, count(*) AS n, quantile_cont({value}, 0.25) AS q1, "
        f"quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3, "
        f"quantile_cont({value}, 0.25) - 1.5 * (quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25)) AS lo, "
        f"quantile_cont({value}, 0.75) + 1.5 * (quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25)) AS hi "
        f"FROM {src} GROUP BY {keys})"
    )


def _boxplot(src: str, value: str, keys: str) -> str:
    using = ", ".join(c.strip() for c in keys.split(","))
    return (
        f"SELECT {keys}, n, min({value}) FILTER (WHERE {value} >= lo AND {value} <= hi) AS whisker_low, "
        f"q1, median, q3, max({value}) FILTER (WHERE {value} >= lo AND {value} <= hi) AS whisker_high, "
        f"count(*) FILTER (WHERE {value} < lo OR {value} > hi) AS n_outliers "
        f"FROM {src} JOIN fences USING ({using}) GROUP BY {keys}, n, q1, median, q3"
    )


PERIOD_BOXPLOT_STATS_SQL = _with(
    _BASE + _PERIODS + [_fences("periods", "total_apps", "period")],
    _boxplot("periods", "total_apps", "period"),
)
SERIES_PERIOD_BOXPLOT_STATS_SQL = _with(
    _BASE + _SERIES_PERIODS + [_fences("speriods", "total", "series, period")],
    _boxplot("speriods", "total", "series, period"),
)
PERIOD_OUTLIERS_SQL = _with(
    _BASE + _PERIODS + [_fences("periods", "total_apps", "period")],
    "SELECT period, date, total_apps, CASE WHEN total_apps < lo THEN 'low' ELSE 'high' END AS side "
    "FROM periods JOIN fences USING (period) WHERE total_apps < lo OR total_apps > hi",
)

# --- breakdowns -------------------------------------------------------------------------------

AREA_SERIES_TOTALS_SQL = _with(
    _BASE,
    "SELECT geo, series, sum(count) AS total, count(*) AS n_months, sum(count) / count(*) AS mean_monthly "
    "FROM long GROUP BY geo, series",
)


def _top_per(keys: str, where: str, name: str, head: str) -> str:
    return (
        f"SELECT {head}, {name}, CAST(rank AS INTEGER) AS rank FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {name} DESC, geo) AS rank FROM "
        f"(SELECT {keys}, geo, sum(count) AS {name} FROM long WHERE {where} GROUP BY {keys}, geo)) "
        "WHERE rank <= 10"
    )


TOP_AREAS_PER_YEAR_SQL = _with(_BASE, _top_per("year", "series = 'BA_BA'", "total_apps", "year, geo"))
TOP_AREAS_BY_SERIES_SQL = _with(_BASE, _top_per("series", "TRUE", "total", "series, geo"))
_SECTOR_BASE = [_LOAD, _AREAS, _LEAF] + _text_chain(sector=False, suffix="_s")
SECTOR_ANNUAL_TOTALS_SQL = _with(
    _SECTOR_BASE,
    "SELECT naics_sector, series, year, sum(count) AS total, count(DISTINCT geo) AS n_areas "
    "FROM long_s GROUP BY naics_sector, series, year",
)
SECTOR_YEAR_OVER_YEAR_SQL = _with(_SECTOR_BASE, _yoy("long_s", "naics_sector, series"))
REGION_ANNUAL_TOTALS_SQL = _with(
    _BASE,
    "SELECT a.parent_geo AS region, l.series, l.year, sum(l.count) AS total, count(DISTINCT l.geo) AS n_areas "
    "FROM long l JOIN areas a ON l.geo = a.geo WHERE a.parent_geo IS NOT NULL GROUP BY ALL",
)
AREA_COVERAGE_SQL = _with(
    _BASE,
    "SELECT geo, series, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_months, "
    "CAST(date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS n_gaps "
    "FROM long GROUP BY geo, series",
)
_PUB_CELLS = " UNION ALL ".join(
    f"SELECT geo, series, make_date(year, {i}, 1) AS date, CAST({m} AS DOUBLE) AS value FROM pub_rows "
    f"WHERE regexp_matches({m}, {_q(DECIMAL_PATTERN)})"
    for i, m in enumerate(MONTHS, start=1)
)
AGGREGATE_RECONCILIATION_SQL = _with(
    _BASE
    + [
        "aggs AS (SELECT geo, area_type FROM areas WHERE area_type IN ('nation', 'region'))",
        "pub_rows AS (SELECT DISTINCT * FROM load WHERE sa = 'U' AND naics_sector = 'TOTAL' "
        "AND year BETWEEN 2021 AND 2024 AND geo IN (SELECT geo FROM aggs))",
        f"pub AS (SELECT geo, series, date, count(DISTINCT value) AS n_published, "
        f"CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS published FROM ({_PUB_CELLS}) "
        "GROUP BY geo, series, date)",
        "leafs AS (SELECT x.geo, l.series, l.date, sum(l.count) AS leaf_sum, count(DISTINCT l.geo) AS n_leaf_areas "
        "FROM long l JOIN areas a ON l.geo = a.geo JOIN aggs x ON (x.area_type = 'nation') "
        "OR (x.area_type = 'region' AND x.geo = a.parent_geo) GROUP BY x.geo, l.series, l.date)",
    ],
    "SELECT coalesce(p.geo, s.geo) AS geo, coalesce(p.series, s.series) AS series, "
    "coalesce(p.date, s.date) AS date, p.published, coalesce(p.n_published, 0) AS n_published, "
    "s.leaf_sum, coalesce(s.n_leaf_areas, 0) AS n_leaf_areas, p.published - s.leaf_sum AS difference "
    "FROM pub p FULL OUTER JOIN leafs s ON p.geo = s.geo AND p.series = s.series AND p.date = s.date",
)
SEASONAL_PROFILE_SQL = _with(
    _BASE,
    "SELECT series, month, CAST(min(month(date)) AS INTEGER) AS month_num, count(*) AS n_years, "
    "avg(total) AS mean_total, min(total) AS min_total, max(total) AS max_total FROM "
    "(SELECT series, month, date, sum(count) AS total FROM long GROUP BY series, month, date) "
    "GROUP BY series, month",
)
# Per area, series and month: all-industry sum beside the sum over the other sectors.
SECTOR_RECONCILIATION_SQL = _with(
    [_LOAD, _AREAS, _LEAF] + _text_chain(sector=False),
    "SELECT geo, series, date, all_industries, sector_sum, n_sectors, "
    "all_industries - sector_sum AS difference FROM "
    "(SELECT geo, series, date, sum(s) FILTER (WHERE naics_sector = 'TOTAL') AS all_industries, "
    "sum(s) FILTER (WHERE naics_sector <> 'TOTAL') AS sector_sum, "
    "count(*) FILTER (WHERE naics_sector <> 'TOTAL') AS n_sectors FROM "
    "(SELECT geo, series, date, upper(naics_sector) AS naics_sector, sum(count) AS s FROM long "
    "GROUP BY ALL) GROUP BY geo, series, date)",
)
# Per series and month, unadjusted and adjusted sums over the areas publishing both, and their ratio.
SEASONAL_FACTORS_SQL = _with(
    [_LOAD, _AREAS, _LEAF] + _text_chain(sa="'U', 'A'"),
    "SELECT series, date, count(*) AS n_areas, sum(u) AS unadjusted, sum(a) AS adjusted, "
    "sum(u) / nullif(sum(a), 0) AS seasonal_factor FROM "
    "(SELECT series, date, geo, sum(count) FILTER (WHERE sa = 'U') AS u, "
    "sum(count) FILTER (WHERE sa = 'A') AS a FROM long GROUP BY series, date, geo) "
    "WHERE u IS NOT NULL AND a IS NOT NULL GROUP BY series, date",
)
FORMATION_RATE_SQL = _with(
    _BASE,
    "SELECT geo, year, total_apps, total_forms, 100.0 * total_forms / nullif(total_apps, 0) AS forms_per_100_apps "
    "FROM (SELECT geo, year, sum(count) FILTER (WHERE series = 'BA_BA') AS total_apps, "
    "sum(count) FILTER (WHERE series = 'BF_SBF8Q') AS total_forms FROM long "
    "WHERE series IN ('BA_BA', 'BF_SBF8Q') GROUP BY geo, year)",
)
# Per area and year, all business applications and the percent of them that are
# high-propensity, from corporations or with planned wages.
APPLICATION_MIX_SQL = _with(
    _BASE,
    "SELECT geo, year, total_apps, high_propensity, corporate, planned_wages, "
    "100.0 * high_propensity / nullif(total_apps, 0) AS high_propensity_pct, "
    "100.0 * corporate / nullif(total_apps, 0) AS corporate_pct, "
    "100.0 * planned_wages / nullif(total_apps, 0) AS planned_wages_pct "
    "FROM (SELECT geo, year, sum(count) FILTER (WHERE series = 'BA_BA') AS total_apps, "
    "sum(count) FILTER (WHERE series = 'BA_HBA') AS high_propensity, "
    "sum(count) FILTER (WHERE series = 'BA_CBA') AS corporate, "
    "sum(count) FILTER (WHERE series = 'BA_WBA') AS planned_wages FROM long "
    "WHERE series IN ('BA_BA', 'BA_HBA', 'BA_CBA', 'BA_WBA') GROUP BY geo, year)",
)
# Per area and year, formations within four quarters of application as a percent of those
# within eight quarters.
FORMATION_SPEED_SQL = _with(
    _BASE,
    "SELECT geo, year, formed_4q, formed_8q, 100.0 * formed_4q / nullif(formed_8q, 0) AS pct_within_4q "
    "FROM (SELECT geo, year, sum(count) FILTER (WHERE series = 'BF_BF4Q') AS formed_4q, "
    "sum(count) FILTER (WHERE series = 'BF_BF8Q') AS formed_8q FROM long "
    "WHERE series IN ('BF_BF4Q', 'BF_BF8Q') GROUP BY geo, year)",
)
AREA_SHARE_OF_NATIONAL_SQL = _with(
    _BASE,
    "SELECT series, year, geo, total, sum(total) OVER (PARTITION BY series, year) AS national_total, "
    "100.0 * total / nullif(sum(total) OVER (PARTITION BY series, year), 0) AS share_pct FROM "
    "(SELECT series, year, geo, sum(count) AS total FROM long GROUP BY series, year, geo)",
)
AREA_RANK_CHANGES_SQL = _with(
    _BASE,
    "SELECT geo, year, total_apps, rank, prev_rank, prev_rank - rank AS rank_change FROM "
    "(SELECT *, lag(rank) OVER (PARTITION BY geo ORDER BY year) AS prev_rank FROM "
    "(SELECT geo, year, total_apps, "
    "CAST(row_number() OVER (PARTITION BY year ORDER BY total_apps DESC, geo) AS INTEGER) AS rank FROM "
    "(SELECT year, geo, sum(count) AS total_apps FROM long WHERE series = 'BA_BA' GROUP BY year, geo)))",
)
# Rows of the long panel per value of each category column; months without rows count 0.
CATEGORY_LEVEL_COUNTS_SQL = _with(
    _BASE,
    "SELECT column_name, level, CAST(sum(n) AS BIGINT) AS n_rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level, 1 AS n FROM long"
        for c in ("sa", "naics_sector", "series", "geo", "month", "series_label")
    )
    + " UNION ALL SELECT 'month', unnest(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', "
    "'sep', 'oct', 'nov', 'dec']), 0) GROUP BY column_name, level",
)


def _agreed(value: str) -> str:
    return f"CASE WHEN min({value}) = max({value}) THEN min({value}) END"


_DECIMAL = f"CASE WHEN regexp_matches(cell, {_q(DECIMAL_PATTERN)}) THEN CAST(cell AS DOUBLE) END"
DELIVERY_DIFFERENCES_SQL = _with(
    [
        _LOAD,
        _LOAD_NUM,
        f"text_cells AS ({_cells('load')})",
        f"number_cells AS ({_cells('load_num')})",
        "covered AS (SELECT geo FROM load WHERE series IS NOT NULL AND year IS NOT NULL "
        "INTERSECT SELECT geo FROM load_num WHERE series IS NOT NULL AND year IS NOT NULL)",
        f"both_cells AS (SELECT {_KEYS}, month, {_DECIMAL} AS t, CAST(NULL AS DOUBLE) AS n FROM text_cells "
        f"UNION ALL SELECT {_KEYS}, month, NULL, CASE WHEN NOT isnan(cell) AND NOT isinf(cell) THEN cell END "
        "FROM number_cells)",
        f"counts AS (SELECT {_KEYS}, month, {_agreed('t')} AS text_count, {_agreed('n')} AS number_count "
        "FROM both_cells WHERE series IS NOT NULL AND year IS NOT NULL AND geo IN (SELECT geo FROM covered) "
        f"GROUP BY {_KEYS}, month)",
    ],
    "SELECT *, number_count - text_count AS difference FROM counts WHERE text_count IS DISTINCT FROM number_count",
)
PRE_PANDEMIC_COMPARISON_SQL = _with(
    [
        _LOAD,
        _AREAS,
        _LEAF,
        "scoped AS (SELECT * FROM load WHERE sa = 'U' AND naics_sector = 'TOTAL' "
        "AND year IN (2019, 2021, 2022, 2023, 2024) AND geo IN (SELECT geo FROM leaf))",
        *_text_chain()[1:],
    ],
    "SELECT *, 100 * (mean_after - mean_2019) / nullif(mean_2019, 0) AS change_pct FROM "
    "(SELECT geo, series, avg(count) FILTER (WHERE year = 2019) AS mean_2019, "
    "avg(count) FILTER (WHERE year > 2019) AS mean_after FROM long GROUP BY geo, series)",
)
_FILLED = [
    _LOAD,
    _AREAS,
    _LEAF,
    f"scoped AS ({_scope('load')})",
    f"cells AS ({_cells('scoped')})",
    "observed AS (SELECT * FROM (SELECT geo, series, make_date(year, month_num, 1) AS date, "
    f"{_agreed('v')} AS v FROM (SELECT *, {_DECIMAL} AS v FROM cells WHERE series IS NOT NULL) "
    "GROUP BY ALL) WHERE v IS NOT NULL)",
    "grid AS (SELECT geo, series, CAST(d AS DATE) AS date FROM (SELECT DISTINCT geo, series FROM observed), "
    "range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d))",
    "near AS (SELECT g.geo, g.series, g.date, max(o.date) FILTER (WHERE o.date <= g.date) AS d0, "
    "min(o.date) FILTER (WHERE o.date >= g.date) AS d1 FROM grid g JOIN observed o USING (geo, series) GROUP BY ALL)",
    "filled AS (SELECT n.geo, n.series, n.date, CASE WHEN d0 = d1 OR d1 IS NULL THEN a.v WHEN d0 IS NULL THEN b.v "
    "ELSE a.v + (b.v - a.v) * datediff('month', d0, n.date) / datediff('month', d0, d1) END AS count, "
    "CASE WHEN d0 = d1 THEN 'observed' ELSE 'filled' END AS status FROM near n "
    "LEFT JOIN observed a ON a.geo = n.geo AND a.series = n.series AND a.date = d0 "
    "LEFT JOIN observed b ON b.geo = n.geo AND b.series = n.series AND b.date = d1)",
]
GAP_FILLED_PANEL_SQL = _with(_FILLED, "SELECT * FROM filled")
SEASONALLY_ADJUSTED_PANEL_SQL = _with(
    [
        *_FILLED,
        "trends AS (SELECT geo, series, date, count, (lag(count, 6) OVER w / 2 + lead(count, 6) OVER w / 2 + "
        "sum(count) OVER (PARTITION BY geo, series ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) / 12 "
        "AS trend FROM filled WINDOW w AS (PARTITION BY geo, series ORDER BY date))",
        "raw AS (SELECT geo, series, month(date) AS m, avg(count / trend) FILTER (WHERE trend <> 0) AS f "
        "FROM trends GROUP BY ALL)",
        "scales AS (SELECT geo, series, CASE WHEN count(f) = 12 THEN avg(f) END AS mean FROM raw GROUP BY ALL)",
    ],
    "SELECT *, count / nullif(seasonal_factor, 0) AS adjusted FROM (SELECT t.*, f / nullif(mean, 0) AS seasonal_factor "
    "FROM trends t JOIN raw r ON r.geo = t.geo AND r.series = t.series AND r.m = month(t.date) "
    "JOIN scales s ON s.geo = t.geo AND s.series = t.series)",
)
AREA_FORECAST_SQL = _with(
    [
        *_BASE,
        "levels AS (SELECT geo, series, month(date) AS m, avg(count) AS level, avg(year) AS mean_year "
        "FROM long GROUP BY ALL)",
        "slopes AS (SELECT geo, series, sum((count - level) * (year - mean_year)) / "
        "nullif(sum((year - mean_year) * (year - mean_year)), 0) AS slope "
        "FROM (SELECT *, month(date) AS m FROM long) JOIN levels USING (geo, series, m) GROUP BY geo, series)",
        "next_year AS (SELECT * FROM load WHERE year = 2025 AND sa = 'U' AND naics_sector = 'TOTAL' "
        "AND geo IN (SELECT geo FROM leaf))",
        f"next_cells AS ({_cells('next_year')})",
        f"next_counts AS (SELECT geo, series, month_num AS m, {_agreed('v')} AS published "
        f"FROM (SELECT *, {_DECIMAL} AS v FROM next_cells) GROUP BY ALL)",
    ],
    "SELECT *, forecast - published AS error FROM (SELECT s.geo, s.series, make_date(2025, r.m, 1) AS date, "
    "level + slope * (2025 - mean_year) AS forecast, published FROM slopes s CROSS JOIN range(1, 13) r(m) "
    "LEFT JOIN levels l ON l.geo = s.geo AND l.series = s.series AND l.m = r.m "
    "LEFT JOIN next_counts n ON n.geo = s.geo AND n.series = s.series AND n.m = r.m)",
)
_EVERY_YEAR = [
    _LOAD,
    _AREAS,
    _LEAF,
    "history AS (SELECT * FROM load WHERE sa = 'U' AND naics_sector = 'TOTAL' AND series IS NOT NULL "
    "AND geo IN (SELECT geo FROM leaf))",
    f"history_cells AS ({_cells('history')})",
    f"seen AS (SELECT * FROM (SELECT geo, series, year, month_num AS m, {_agreed('v')} AS v "
    f"FROM (SELECT *, {_DECIMAL} AS v FROM history_cells) GROUP BY ALL) WHERE v IS NOT NULL)",
]
FORECAST_BACKTEST_SQL = _with(
    [
        *_EVERY_YEAR,
        "complete AS (SELECT geo, series, year FROM seen GROUP BY ALL HAVING count(*) = 12)",
        "tested AS (SELECT s.geo, s.series, s.year FROM (SELECT DISTINCT geo, series, year FROM seen) s "
        "JOIN complete c ON c.geo = s.geo AND c.series = s.series AND c.year BETWEEN s.year - 4 AND s.year - 1 "
        "GROUP BY ALL HAVING count(*) = 4)",
        "base AS (SELECT t.geo, t.series, t.year, b.year AS base_year, b.m, b.v FROM tested t "
        "JOIN seen b ON b.geo = t.geo AND b.series = t.series AND b.year BETWEEN t.year - 4 AND t.year - 1)",
        # Every calendar month has the same four years, so one line through all months has their slope.
        # It is kept times 60, the sum of squares of the centred years, as are all errors: whole numbers sum exactly.
        "slopes AS (SELECT geo, series, year, sum(v * (base_year - year + 2.5)) AS slope FROM base GROUP BY ALL)",
        "months AS (SELECT geo, series, year, m, avg(v) AS mean, max_by(v, base_year) AS latest FROM base GROUP BY ALL)",
        "errors AS (SELECT geo, series, unnest(['trend', 'last_year', 'average']) AS method, "
        "unnest([60 * mean + 2.5 * slope - 60 * v, 60 * (latest - v), 60 * (mean - v)]) AS error "
        "FROM months JOIN slopes USING (geo, series, year) JOIN seen USING (geo, series, year, m))",
        "missed AS (SELECT geo, series, method, count(*) AS n_months, avg(error) / 60 AS mean_error, "
        "avg(abs(error)) / 60 AS mean_abs_error FROM errors GROUP BY ALL)",
    ],
    "SELECT *, mean_abs_error <= min(mean_abs_error) OVER (PARTITION BY geo, series) + 0.000001 AS is_best FROM missed",
)
GROWTH_DECOMPOSITION_SQL = _with(
    [
        _LOAD,
        _AREAS,
        _LEAF,
        f"scoped AS ({_scope('load', sector=False)})",
        f"cells AS ({_cells('scoped')})",
        f"counts AS (SELECT geo, upper(naics_sector) AS sector, series, year, month_num AS m, {_agreed('v')} AS v "
        f"FROM (SELECT *, {_DECIMAL} AS v FROM cells WHERE series IS NOT NULL AND upper(naics_sector) <> 'TOTAL') GROUP BY ALL)",
        "pairs AS (SELECT x.geo, x.sector, x.series, y.year, x.v AS a, y.v AS b FROM counts x JOIN counts y ON y.geo = x.geo "
        "AND y.sector = x.sector AND y.series = x.series AND y.year = x.year + 1 AND y.m = x.m WHERE a IS NOT NULL AND b IS NOT NULL)",
        "nation AS (SELECT series, year, sum(b) / nullif(sum(a), 0) AS n FROM pairs GROUP BY ALL)",
        "sectors AS (SELECT series, year, sector, sum(b) / nullif(sum(a), 0) AS own FROM pairs GROUP BY ALL)",
    ],
    "SELECT geo, series, year, sum(a) AS previous_total, sum(b) AS total, sum(a) * any_value(n - 1) AS national_part, "
    "sum(a * (coalesce(own, n) - n)) AS industry_part, CASE WHEN any_value(n) IS NOT NULL THEN sum(b - a * coalesce(own, n)) END "
    "AS local_part FROM pairs JOIN nation USING (series, year) JOIN sectors USING (series, year, sector) GROUP BY geo, series, year",
)
_ADJUSTED = [*_FILLED, "adjusted AS (" + SEASONALLY_ADJUSTED_PANEL_SQL + ")"]
UNUSUAL_COUNTS_SQL = _with(
    [
        *_ADJUSTED,
        "ratios AS (SELECT a.*, adjusted / trend AS ratio FROM adjusted a JOIN filled f USING (geo, series, date) "
        "WHERE trend > 0 AND adjusted IS NOT NULL AND status = 'observed')",
        "fences AS (SELECT geo, series, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3 FROM ratios GROUP BY ALL)",
    ],
    "SELECT geo, series, date, count, trend * seasonal_factor AS expected, ratio, CASE WHEN ratio < q1 THEN 'low' ELSE 'high' END "
    "AS side FROM ratios JOIN fences USING (geo, series) "
    "WHERE ratio < q1 - 1.5 * (q3 - q1) - 0.000001 OR ratio > q3 + 1.5 * (q3 - q1) + 0.000001",
)
DOWNTURN_SPELLS_SQL = _with(
    [
        *_ADJUSTED,
        "moves AS (SELECT geo, series, date, trend, lag(trend) OVER w AS before, row_number() OVER w AS n FROM adjusted "
        "WINDOW w AS (PARTITION BY geo, series ORDER BY date))",
        "falls AS (SELECT *, n - row_number() OVER (PARTITION BY geo, series ORDER BY date) AS run FROM moves "
        "WHERE trend < before - 0.000001)",
        "spells AS (SELECT geo, series, min(date) AS first_date, max(date) AS last_date, count(*) AS n_months, "
        "arg_min(before, date) AS start_level, arg_max(trend, date) AS end_level FROM falls GROUP BY geo, series, run HAVING count(*) >= 3)",
    ],
    "SELECT s.*, 100 * (end_level - start_level) / nullif(start_level, 0) AS change_pct, (SELECT count(DISTINCT o.geo) FROM spells o "
    "WHERE o.series = s.series AND o.geo <> s.geo AND o.first_date <= s.last_date AND o.last_date >= s.first_date) AS n_other_areas "
    "FROM spells s",
)
PANEL_UPDATE_SQL = _with(
    [
        _LOAD,
        _LOAD_NUM,
        f"text_cells AS ({_cells('load')})",
        f"number_cells AS ({_cells('load_num')})",
        f"stored AS (SELECT {_KEYS}, month, {_agreed('v')} AS previous_count FROM (SELECT *, {_DECIMAL} AS v FROM text_cells) GROUP BY ALL)",
        f"later AS (SELECT {_KEYS}, month, {_agreed('v')} AS latest FROM (SELECT *, CASE WHEN NOT isnan(cell) AND NOT isinf(cell) "
        "THEN cell END AS v FROM number_cells) GROUP BY ALL)",
        f"joined AS (SELECT * FROM (SELECT * FROM stored WHERE previous_count IS NOT NULL) FULL JOIN "
        f"(SELECT * FROM later WHERE latest IS NOT NULL) USING ({_KEYS}, month) WHERE series IS NOT NULL AND year IS NOT NULL)",
    ],
    f"SELECT {_KEYS}, month, coalesce(latest, previous_count) AS count, previous_count, CASE WHEN latest IS NULL THEN 'kept' "
    "WHEN previous_count IS NULL THEN 'added' WHEN latest = previous_count THEN 'confirmed' ELSE 'revised' END AS status FROM joined",
)
PANEL_REVISIONS_SQL = _with(
    [_LOAD, f"cells AS ({_cells('load')})", f"numbers AS (SELECT *, {_DECIMAL} AS v FROM cells WHERE series IS NOT NULL AND year IS NOT NULL)"],
    f"SELECT {_KEYS}, month, count(DISTINCT v) AS n_values, min(v) AS lowest, max(v) AS highest FROM numbers "
    "GROUP BY ALL HAVING count(DISTINCT v) > 1",
)
PANEL_SUBTOTALS_SQL = _with(
    [
        _LOAD,
        _AREAS,
        _LEAF,
        f"sector_rows AS (SELECT DISTINCT * REPLACE (upper(naics_sector) AS naics_sector) FROM ({_scope('load', sector=False)}) "
        "WHERE upper(naics_sector) <> 'TOTAL')",
        f"sector_clean AS (SELECT * FROM sector_rows WHERE {_PRESENT} AND NOT ({_TEXT_SPECIAL}))",
        f"sector_cells AS ({_cells('sector_clean')})",
        f"readable AS (SELECT *, {_DECIMAL} AS v FROM sector_cells)",
    ],
    "SELECT series, naics_sector, parent_geo AS region, year, sum(v) AS total, "
    "3 - grouping(naics_sector) - grouping(parent_geo) - grouping(year) AS n_levels "
    "FROM readable JOIN areas USING (geo) WHERE v IS NOT NULL AND parent_geo IS NOT NULL GROUP BY series, CUBE (naics_sector, parent_geo, year)",
)
