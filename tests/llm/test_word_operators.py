"""Set joins, spelling variants and periodic runs against brute force, on rows made up here."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from shelfrank.llm import jaccardjoin, neardup, periodicity, setlinks, shinglesets, spelling

SCHEMA = "doc_id long, text string, node string, word string, key string, n long, runs string, place long"


def table(spark, texts):
    """The texts with clashing extra columns; the last row comes twice."""
    rows = [(i, t, "x", None, "k", 1, "r", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], SCHEMA).repartition(3)


def shingle_sets(texts, width):
    out = []
    for t in texts:
        w = (t or "").encode().lower().split()
        out.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    return out


def components(sets, percent):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(sets))]


@pytest.fixture(scope="module")
def drifting_texts():
    """A long chain of copies, each a little further from the first, copies just below the limit, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    now = [word() for _ in range(60)]
    out = []
    for _ in range(90):
        now = list(now)
        for _ in range(rng.choice([0, 1, 1, 2])):
            now[rng.randrange(len(now))] = word()
        out.append(" ".join(now))
    base = [word() for _ in range(80)]
    for _ in range(60):
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    return [*out, "", None, " \n", "one", "One", "a b c", "word " * 30_000, *[out[0]] * 20]


def test_jaccard_join_matches_brute_force(spark, drifting_texts):
    sets = shingle_sets(drifting_texts, 4)
    got = jaccardjoin.jaccard_components(table(spark, drifting_texts)).collect()
    assert len(got) == len(sets) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (i, len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets, 85)))}
    assert jaccardjoin.jaccard_components(table(spark, [])).count() == 0


@pytest.mark.parametrize("nodes", [4, 25])
def test_groups_dealt_to_many_tasks_lose_no_link(spark, drifting_texts, monkeypatch, nodes):
    monkeypatch.setattr(setlinks, "BLOCK_NODES", nodes)
    for run, width, percent in ((jaccardjoin.jaccard_components, 4, 85), (neardup.near_duplicates, 5, 75)):
        got = {r.doc_id: r.component_id for r in run(table(spark, drifting_texts)).collect()}
        assert list(map(got.get, range(len(got)))) == components(shingle_sets(drifting_texts, width), percent)


def test_texts_are_looked_up_once(spark, drifting_texts, monkeypatch):
    """Also if groups dealt to many tasks are compared a second time."""
    asked, find = [], shinglesets.similar_components
    monkeypatch.setattr(setlinks, "BLOCK_NODES", 4)
    monkeypatch.setattr(shinglesets, "similar_components", lambda buckets, sizes, texts, *rest: find(
        buckets, sizes, lambda rows: asked.append(rows.columns) or texts(rows), *rest))
    assert jaccardjoin.jaccard_components(table(spark, drifting_texts)).count() == len(drifting_texts) + 1
    assert asked == [["node"]]


def test_links_of_a_group_form_a_forest():
    rng = np.random.default_rng(5)
    for _ in range(40):
        base = rng.choice(1000, 30, replace=False)
        sets = [np.unique(np.where(rng.random(30) < rng.choice([0, .05, .2]), rng.integers(0, 1000, 30), base))
                for _ in range(25)]
        given = np.where(rng.random(25) < .3, 99, np.arange(25))       # some sets are tied beforehand
        links = list(setlinks.spanning_links(np.concatenate(sets), np.array([len(s) for s in sets]), given, 75))
        assert len(links) < len(set(given))
        label = given.tolist()
        for i, j in links:
            assert label[i] != label[j]
            label = [label[i] if x == label[j] else x for x in label]
        for i in range(25):
            for j in range(i):
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j])):
                    assert label[i] == label[j]


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(6)
    for _ in range(1500):
        n = int(np.exp(rng.uniform(0, 8)))
        lost = int(rng.integers(0, n * 15 // 100 + 1))
        more = max(0, int(100 * (n - lost) / 85 - n))                 # as different as linked sets can be
        a, b = rng.integers(0, 1 << 64, n, np.uint64), rng.integers(0, 1 << 64, more, np.uint64)
        one, two = np.unique(a), np.unique(np.concatenate([a[lost:], b]))
        assert len(np.intersect1d(jaccardjoin.signatures(one), jaccardjoin.signatures(two)))


def edits(a, b):
    """Whether exactly one inserted, deleted or replaced letter parts two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(7)
    long = "abcdé" * 30
    words = ["".join(rng.choices("abcéß", k=rng.randint(6, 7))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "Éaaaaa"]
    words += [long, long[1:], long[:70] + "x" + long[70:], long[:64], long[:65], long[::-1]]
    texts = [" ".join(w for w in words if rng.random() < .5) for _ in range(12)]
    texts += ["aaaaaa, AAAAAA-aaaaaa1" * 40, "aaaaaaa " * 30, "aaaaaaab " * 6, f"{long} " * 99, "", None, "x" * 200_000]
    counts = collections.Counter()
    for t in [*texts, texts[-1]]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    want = set()
    form = {}
    near = {w: [v for v in n if v != w and edits(v, w)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    assert any(w[1] for w in want) and any(len(w[0]) > spelling.CARRIED and w[4] for w in want)
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, texts)).collect()} == want
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def runs_of(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            stop = start
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            if stop > start and stop - start + p >= max(6, 4 * p):
                found.setdefault((start, stop - start + p), p)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["", None, " \t ", "a", "a a a a a", " a a a a a a ", "a b " * 500, "A a " * 4]
    for _ in range(150):
        words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.randint(0, 300))]
        if words and rng.random() < .6:
            at = rng.randrange(len(words))
            p = rng.randint(1, max(1, (len(words) - at) // 4))
            words = [w if i < at else words[at + (i - at) % p] for i, w in enumerate(words)]
        texts.append("\n ".join(words))
    got = {r.doc_id: r for r in periodicity.periodic_runs(table(spark, texts)).collect()}
    summary = {r.doc_id: r for r in periodicity.run_summary(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words)
        repeated = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in repeated)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (summary[i].n_runs, summary[i].start, summary[i].length, summary[i].period) == (len(runs), *best)
    assert periodicity.periodic_runs(table(spark, [])).count() == 0
