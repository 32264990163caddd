"""Property checks of the pure helpers over many random inputs."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.functions.dates import months_before


@given(st.dates(min_value=dt.date(1901, 1, 1), max_value=dt.date(2099, 12, 31)), st.integers(0, 240))
def test_months_before_keeps_the_day_or_rolls_forward(day, months):
    got = months_before(day, months)
    total = day.year * 12 + day.month - 1 - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    if day.day <= last:
        assert got == dt.date(year, month, day.day)
    else:
        assert got == dt.date(year, month, last) + dt.timedelta(days=day.day - last)


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 40), st.data())
def test_allocation_invariants(spark, n_orders, data):
    from shoplens.operators.generate import allocate_lines
    n_lines = data.draw(st.integers(n_orders, 5 * n_orders))
    rows = allocate_lines(spark, n_orders, n_lines).orderBy("order_number").collect()
    counts = [r.n_lines for r in rows]
    assert sum(counts) == n_lines and max(counts) - min(counts) <= 1 and 1 <= min(counts) <= max(counts) <= 5
    assert [r.first_line_id for r in rows] == [1] + [r.last_line_id + 1 for r in rows[:-1]]
