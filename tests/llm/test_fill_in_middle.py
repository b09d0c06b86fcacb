"""Cuts against a plain regular expression, and training texts against the documents they came from."""

import hashlib
import re

import pytest

from blocktables.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "é", "one two", "ab1cd  ef\n", "日本語 text ½😀x", "a <P> b", "<S>", "x<M", "<M>", "word " * 5000, "x" * 20_000, "é" * 9000 + "z" * 9000, ("ab, " * 40 + "\r\n") * 60]


def units_of(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_every_unit_is_found(text):
    units, index = units_of(text), fim.UnitIndex(text.encode())
    assert index.n == len(units)
    places = sorted({0, 1, len(units) // 3, len(units) // 2, len(units) - 1, len(units)} & set(range(len(units) + 1)))
    assert [index.points_before(k) for k in places] == [len("".join(units[:k])) for k in places]


def expected(key, text):
    text, units = text or "", units_of(text or "")
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return key, len(units), form, len(prefix), len(middle), output


def test_training_texts_equal_brute_force_and_are_read_back(spark):
    rows = [(None if k == 7 else k // 2, TEXTS[k % len(TEXTS)], "clash", k) for k in range(30 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fim.fill_in_middle(docs)
    order = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted((expected(k, t) for k, t, *_ in rows), key=order)
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}
    back = found.select(fim.restored(found["output"], found["form"]).alias("text")).collect()
    assert sorted(r["text"] for r in back) == sorted(t or "" for _, t, *_ in rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
