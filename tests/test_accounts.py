"""People behind accounts, against a comparison of all records that share a contact."""

import collections
import itertools
import random

import pytest

from tests import brute
from tests.conftest import data_dir
from tiffin.plans import accounts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def people(records):
    top = {r[0]: r[0] for r in records}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    blocks = collections.defaultdict(set)
    for own, name, phone, email in records:
        digits = "".join(c for c in phone or "" if c in "0123456789")
        for contact in (("phone", digits[-10:]) if len(digits) >= 10 else None, ("email", email.strip().lower()) if (email or "").strip() else None):
            if contact and name is not None:
                blocks[contact].add((name.strip().lower(), own))
    for block in blocks.values():
        for (a, x), (b, y) in itertools.combinations(block, 2):
            if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
                x, y = find(x), find(y)
                top[max(x, y)] = min(x, y)
    person = {i: find(i) for i in top}
    size = collections.Counter(person.values())
    return {(i, p, size[p]) for i, p in person.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_people_match_all_pairs(spark, dataset):
    root = data_dir(dataset)
    records = [tuple(r) for name in ("customers", "customer_signups")
               for r in brute._none(brute.load(root, name)[["customerid", "name", "phone", "email"]]).itertuples(index=False)]
    expected = people(records)
    assert max(n for *_, n in expected) > 1
    assert {tuple(r) for r in accounts.run_merge_customer_accounts(spark, root).collect()} == expected


@pytest.mark.parametrize("crowd", [4, 64])
def test_many_names_at_one_contact(spark, crowd):
    # Made-up accounts: half of all share a switchboard, and some lead from one person to the next.
    rng = random.Random(1)
    name = lambda: "".join(rng.choice("abc") for _ in range(rng.randrange(0, 9)))
    records = [(i, name(), "+1 (555) 000-0000" if i % 2 else f"{i:010d}", None if i % 3 else f" X{i // 9}@mail.test") for i in range(300)]
    records += [(500 + i, "chain" + "x" * i, "1234567890", None) for i in range(30)] + [(600, None, "1234567890", " "), (600, "chain", "12", "")]
    data = spark.createDataFrame(records, "customerid long, name string, phone string, email string")
    assert {tuple(r) for r in accounts.same_people(data, crowd).collect()} == people(records)
    assert accounts.same_people(data.where("false"), crowd).count() == 0
