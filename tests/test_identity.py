"""Identity groups follow shared contacts transitively."""

from __future__ import annotations

import random

from shoplens.operators.identity import resolve_identities
from tests.fixture import CUSTOMERS


def test_transitive_links_and_normalised_emails(spark):
    # Made-up customer records: 1-2 share an email (case and spaces differ), 2-3 a phone,
    # 4 stands alone, 5 and 6 have null contacts, 7 repeats 1's row.
    rows = [
        (1, "A", "A", "Pat@Example.test", None, None, None, None, None, None),
        (2, "B", "B", "  pat@example.test ", "555-1", None, None, None, None, None),
        (3, "C", "C", "c@example.test", "555-1", None, None, None, None, None),
        (4, "D", "D", "d@example.test", "555-2", None, None, None, None, None),
        (5, "E", "E", None, None, None, None, None, None, None),
        (6, "F", "F", None, None, None, None, None, None, None),
        (1, "A", "A", "Pat@Example.test", None, None, None, None, None, None),
    ]
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in resolve_identities(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_long_chain_in_random_order_resolves(spark):
    # Made-up records: a chain of 1024 in random id order, each sharing an email or a phone
    # with the next; records from 5000 on pair up through phones only.
    ids = list(range(1024))
    random.Random(3).shuffle(ids)
    rows = [(i, "N", "N", f"e{(k + 1) // 2}@example.test", f"p{k // 2}", None, None, None, None, None)
            for k, i in enumerate(ids)]
    rows += [(5000 + i, "M", "M", f"m{i}@example.test", f"q{i // 2}", None, None, None, None, None)
             for i in range(64)]
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in resolve_identities(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    assert all(got[i] == (0, 1024) for i in range(1024))
    assert got[5001] == (5000, 2) and got[5063] == (5062, 2)
