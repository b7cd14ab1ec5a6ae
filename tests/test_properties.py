"""Laws checked on generated histories (the histories are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import writes_df
from keyfold.operators import changes

OPS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["PUT", "UPDATE", "DELETE"]),
        st.integers(0, 5),
        st.sampled_from(["Books", None]),
        st.integers(1, 9),
    ),
    min_size=1,
    max_size=12,
)


def _apply(writes):
    """Brute force: apply writes one by one in (write_ts, seq) order."""
    table = {}
    for item, op, _, seq, cat, name, price in sorted(writes, key=lambda w: (w[2], w[3])):
        if op == "DELETE":
            table.pop(item, None)
        else:
            table[item] = (cat, name, None if price is None else Decimal(str(price)).quantize(Decimal("0.01")))
    return table


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(OPS)
def test_apply_item_writes_equals_one_by_one(spark, ops):
    writes = [(i, op, m, n, c, f"n{n}", p) for n, (i, op, m, c, p) in enumerate(ops)]
    got = {
        r["itemId"]: (r["category"], r["name"], r["price"])
        for r in changes.apply_item_writes(writes_df(spark, writes)).collect()
    }
    assert got == _apply(writes)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(OPS, st.integers(0, 5))
def test_netted_window_moves_state_from_start_to_end(spark, ops, cut):
    writes = [(i, op, m, n, c, f"n{n}", p) for n, (i, op, m, c, p) in enumerate(ops)]
    df = writes_df(spark, writes)
    records = changes.capture_item_changes(df)
    base = dt.datetime(2024, 1, 1)
    start, end = base + dt.timedelta(minutes=cut), base + dt.timedelta(minutes=6)
    net = {r["item_id"]: r["NewImage"] for r in changes.net_changes(records, ["item_id"], start, end).collect()}
    before = _apply([w for w in writes if w[2] < cut])
    after = _apply(writes)
    for item, image in net.items():
        if image is None:
            before.pop(item, None)
        else:
            before[item] = (image["category"], image["name"], image["price"])
    assert before == after
