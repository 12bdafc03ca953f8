"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from quire.llm import spelling_variants

DOCS = "doc_id long, text string, word string, n string, key string"


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode()) if doc_id is not None else 1
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in words.items():
        others = [v for v in words if one_edit_apart(w, v)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, near[w], words.get(form[w])))
    return out


def made_up_rows():
    """Invented words, their misspellings, runs of one letter, accents, capitals, nulls, repeated rows and one long word."""
    rng = random.Random(11)
    stems = ["".join(rng.choice("abcdéÿÀ×") for _ in range(rng.randint(6, 9))) for _ in range(25)] + ["aaaaaaaa", "aaaaaaa", "bookshop"]
    rows = []
    for i in range(400):
        words = []
        for _ in range(rng.randint(1, 30)):
            w = stems[min(rng.randrange(28), rng.randrange(28))]
            if rng.random() < 0.1:
                at = rng.randrange(len(w))
                w = rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice("abz") + w[at:], w[:at] + "z" + w[at + 1:], w.upper()])
            words.append(w)
        rows.append((i, rng.choice([" ", "-", "1", "\n"]).join(words), "x", "y", "z"))
    long = "ab" * 20_000
    rows += [(None, "bookshop bookshap bookshap", None, None, None), (900, None, None, None, None), (901, "", None, None, None),
             (902, long + " " + long + " " + long[1:] + " " + long[1:], None, None, None),
             (903, "chainword " * 400 + "chainwrd " * 40 + "chinwrd " * 3, None, None, None), rows[3], rows[3]]
    return rows


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, symbols):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    out = spelling_variants.group_variants(docs, symbols=symbols)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in out.collect()]
    want = plain_variants(rows)
    assert len(got) == len(want) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_rows_without_long_words(spark):
    docs = spark.createDataFrame([(1, None, "", "", ""), (2, "short words", "", "", "")], DOCS)
    assert spelling_variants.group_variants(docs).count() == 0
    assert spelling_variants.group_variants(docs.where("doc_id > 5")).count() == 0


def test_words_are_counted_as_they_stand_without_typing_errors(spark):
    docs = spark.createDataFrame([(i, "keyboard keyboard " * 20 + "keybord keybord", "", "", "") for i in range(5)], DOCS)
    got = {tuple(r) for r in spelling_variants.group_variants(docs, misspell=None).collect()}
    assert got == {("keyboard", None, "keyboard", 200, 1, None), ("keybord", "keyboard", "keyboard", 10, 1, 200)}
