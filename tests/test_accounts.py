"""Accounts of one company, and keys and links found in data, against plain recomputations."""

from __future__ import annotations

import random
import re
from itertools import combinations

from starmart.operators import accounts


def test_companies_equal_comparing_all_records(spark):
    draw = random.Random(4)
    bases = ["Northern Motor Parts Ltd", "Nørre Auto", "ABC", "Highway Garage", "Highland Garages"]
    rows = []
    for i in range(160):
        name = draw.choice(bases) + draw.choice(["", "", " Co", f" {i}"])
        at = draw.randrange(len(name))
        name = draw.choice([name, name.upper(), f"  {name.replace(' ', '   ')}", name[:at] + name[at + 1:], None, ""])
        rows.append((draw.randrange(120), name, draw.choice([None, "", "a@x.example", " B@X.EXAMPLE", "c@y.example", "none", "d@"])))

    def even(text):
        return re.sub(" +", " ", (text or "").lower().strip(" ")) or None

    shown = [(i, even(n), (even(e) or "").rpartition("@")[2] if "@" in (e or "") else "") for i, n, e in rows]
    company = {i: i for i, _, _ in rows}

    def pieces(name):
        return {name[k:k + 3] for k in range(max(1, len(name) - 2))}

    def root(i):
        while company[i] != i:
            i = company[i]
        return i

    for (i, name, domain), (j, other, second) in combinations(shown, 2):
        if name and other:
            one, two = pieces(name), pieces(other)
            if name == other or domain and domain == second and 10 * len(one & two) >= 7 * len(one | two):
                a, b = sorted((root(i), root(j)))
                company[b] = a
    made = spark.createDataFrame(rows, "customer_id long, customer_name string, email string")
    found = {tuple(r) for r in accounts.link_customer_accounts(made).collect()}
    assert found == {(i, root(i)) for i in company}
    assert 5 < len({c for _, c in found}) < len(found)
