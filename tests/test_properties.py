"""Laws that hold for any panel: idempotent cleaning, additive totals, partition independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.operators.clean import clean_text_panel
from panelkit.operators.reshape import long_from_text
from tests.helpers import areas, row, text_panel

CELL = st.sampled_from(["1", "2", "5", "12.0", "2.9", "NA", "", "D", "1,204", "Inf", "nan", " 7 "])
ROW = st.tuples(
    st.sampled_from(["BA_BA", "BF_SBF8Q", "ba_ba"]),
    st.sampled_from(["CA", "TX", "DC", "US", " CA "]),
    st.integers(2020, 2025),
    st.lists(CELL, min_size=12, max_size=12),
    st.sampled_from(["U", "A"]),
)
PANELS = st.lists(ROW, min_size=1, max_size=12)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _panel(spark, rows):
    from panelkit.sources.panel import normalize_text_panel

    built = [row(s, g, y, cells, sa=sa) for s, g, y, cells, sa in rows]
    return normalize_text_panel(text_panel(spark, built + built[:2]))


@FAST
@given(rows=PANELS)
def test_cleaning_is_idempotent(spark, rows):
    lookup = areas(spark)
    once = clean_text_panel(_panel(spark, rows), lookup)
    twice = clean_text_panel(once, lookup)
    assert sorted(once.collect()) == sorted(twice.collect())


@FAST
@given(rows=PANELS)
def test_monthly_totals_add_up_to_annual(spark, rows):
    long = long_from_text(clean_text_panel(_panel(spark, rows), areas(spark)))
    monthly = long.groupBy("series", "year", "month").agg(F.sum("count").alias("t"))
    from_months = monthly.groupBy("series", "year").agg(F.sum("t").alias("t"))
    annual = long.groupBy("series", "year").agg(F.sum("count").alias("t"))
    a = {(r.series, r.year): r.t for r in from_months.collect()}
    b = {(r.series, r.year): r.t for r in annual.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


@FAST
@given(rows=PANELS, parts=st.integers(1, 7))
def test_result_does_not_depend_on_partitioning(spark, rows, parts):
    panel = _panel(spark, rows)
    lookup = areas(spark)
    one = long_from_text(clean_text_panel(panel.coalesce(1), lookup))
    many = long_from_text(clean_text_panel(panel.repartition(parts), lookup))
    assert sorted(one.collect()) == sorted(many.collect())
