"""Vector search, whitening and phrases against plain Python, over small made-up rows with nulls, copies,
ties, very large values and empty tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from treelab.llm import nearest_vectors, phrases, queries, whitening

VECTORS = "vec_id bigint, x array<double>, score string"


def _vectors(n, dims, seed, size=40):
    rng = random.Random(seed)
    return [[float(rng.randint(-size, size)) for _ in range(dims)] for _ in range(n)]


def _nearest(rows, wanted, k):
    """Brute force over (id, vector); vectors may differ in length."""
    found = []
    for query, x in wanted:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(x, y)), name) for name, y in rows if name != query)
        found += [(query, rank, name, -score) for rank, (score, name) in enumerate(scored[:k], 1)]
    return sorted(found)


def _plain(df):
    return sorted(tuple(row) for row in df.collect())


def test_nearest_vectors_equal_brute_force(spark):
    rows = list(enumerate(_vectors(300, 20, 1)))
    rows += [(1000 + k, rows[7][1]) for k in range(30)]  # a group of copies: ties in every score
    rows += [(2000, [5.0] * 3), (2001, []), (2002, [0.0] * 20)]
    odd = [(None, [1.0] * 20), (3000, None), (3001, [1.0, None]), (3002, [math.nan] * 20), (3003, [math.inf] * 20)]
    table = spark.createDataFrame([(*r, "clashing name") for r in rows + odd], VECTORS).repartition(5)
    wanted = table.where("vec_id % 10 = 0")
    expected = _nearest(rows, [r for r in rows if r[0] % 10 == 0], 5)
    assert _plain(nearest_vectors.nearest_vectors(table, wanted)) == expected
    assert _plain(nearest_vectors.nearest_vectors(table, wanted, query_block=9)) == expected


def test_nearest_vectors_of_tiny_and_huge_tables(spark):
    few = spark.createDataFrame([(0, [3.0, 1.0]), (1, [2.0, 2.0]), (2, [-1.0, 0.0])], "id bigint, x array<double>")
    assert _plain(nearest_vectors.nearest_vectors(few, few.where("id = 0"))) == [(0, 1, 1, 8), (0, 2, 2, -3)]
    assert nearest_vectors.nearest_vectors(few, few.where("id > 5")).count() == 0
    assert nearest_vectors.nearest_vectors(few.where("id > 5"), few).count() == 0
    large = spark.createDataFrame([(0, [2.0**31, 1.0]), (1, [2.0**31, 3.0]), (2, [2.0**60, 0.0])], "id bigint, x array<double>")
    assert _plain(nearest_vectors.nearest_vectors(large, large.where("id = 0"))) == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**62 + 3)]


def test_segments_bound_the_inner_product():
    rng = np.random.default_rng(3)
    one, two = rng.normal(size=(50, 32)), rng.normal(size=(60, 32))
    for width in nearest_vectors.WIDTHS:
        bound = nearest_vectors.segment_statistics(one, width) @ nearest_vectors.segment_statistics(two, width).T
        assert (bound >= one @ two.T - 1e-9).all()


def test_filter_leaves_few_pairs_of_smooth_vectors():
    """Vectors that change slowly are described well by wide segments, so most pairs need no full product."""
    rng = np.random.default_rng(4)
    smooth = np.rint(np.repeat(rng.normal(size=(2000, 4)), 16, axis=1) * 50)
    queries_, exact = smooth[:20], smooth[:20] @ smooth.T
    least = np.sort(exact, axis=1)[:, -5]
    stats = [nearest_vectors.segment_statistics(queries_, w) for w in nearest_vectors.WIDTHS]
    q, v, found = nearest_vectors.survivors(queries_, stats, least, smooth)
    assert sorted(zip(q, v)) == sorted(zip(*np.nonzero(exact >= least[:, None]))) and (found == exact[q, v]).all()


def test_whitened_components_match_a_local_fit(spark):
    vectors = [[int(x) for x in v] for v in _vectors(700, 6, 5)]
    vectors = [[a + b, b, c, 3 * c + d, e, f] for a, b, c, d, e, f in vectors]
    rows = list(enumerate(vectors)) + [(5000 + k, vectors[0]) for k in range(400)]  # copies count once in the fit
    odd = [(None, vectors[1]), (9000, None), (9001, [1, None, 2, 3, 4, 5])]
    table = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id bigint, x array<bigint>, whitened double").repartition(4)
    white, fitted = whitening.whiten(table, components=4)
    found = {}
    for name, component, far, value in white.collect():
        found.setdefault(name, {})[component] = (far, value)
    assert len(found) == len(rows) + 1 and all(set(parts) == {1, 2, 3, 4} for parts in found.values())

    x = np.unique(np.array(vectors), axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh((x - x.mean(axis=0)).T @ (x - x.mean(axis=0)) / n)
    assert fitted.n == n and fitted.sums == sums.tolist() and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    for component in range(4):
        axis = axes[:, -1 - component] / np.sqrt(values[-1 - component])
        mine = np.array([found[name][component + 1][1] for name, _ in rows])
        expected = (np.array([v for _, v in rows]) - sums / n) @ axis
        assert min(abs(mine - expected).max(), abs(mine + expected).max()) < 1e-9
    assert all(found[name][1][0] == sum((n * a - int(s)) ** 2 for a, s in zip(v, sums)) for name, v in rows)


@pytest.mark.parametrize("rows", [[], [(1, [2, 3])], [(1, [2, 3]), (2, [2, 3])], [(1, None)], [(1, [])]])
def test_nothing_to_whiten(spark, rows):
    white, _ = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>"))
    assert white.count() == 0


def test_deviations_stay_exact_beyond_doubles():
    x = np.array([[2**33, 1], [2**40, 7]], np.int64)
    assert whitening.deviations(x, 3, [2**32, 5]) == [None if v >= 2**63 else v for v in (
        sum((3 * int(a) - s) ** 2 for a, s in zip(row, [2**32, 5])) for row in x)]


def _brute_collocations(docs, threshold, top, covered=80, longest=4):
    counts, words_of = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[at:at + size]) for at in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= threshold}
    longer = {}
    for (lang, *words), a in frequent.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                part = (lang, *words[at:at + size])
                longer[part] = max(longer.get(part, 0), a)
    found = {}
    for phrase, a in frequent.items():
        if 100 * longer.get(phrase, 0) >= covered * a:
            continue
        lang, words = phrase[0], phrase[1:]
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, text.decode(), -a, left, right, words_of[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1))


def _phrase_docs(seed=6):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(40)]
    docs = []
    for k in range(300):
        text = " ".join(rng.choices(words, [1 / (1 + j) for j in range(40)], k=60))
        if k % 3 == 0:
            text += " New\tYork City Hall, " + "San  Francisco Bay! " * 2
        docs.append((rng.choice(["en", "de", None]), text))
    return docs + [("en", None), ("en", ""), ("xx", " .,;\t\r\n"), ("und", "w0 w1 w0 w1"), ("en", "é ß Ä " * 40), ("en", "x " * 5000)] + [("de", "same text again")] * 50


def test_collocations_equal_brute_force(spark):
    docs = _phrase_docs()
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n bigint").repartition(6)
    assert _plain(phrases.collocations(table, 12, 25)) == _brute_collocations(docs, 12, 25)


def test_collocations_do_not_depend_on_shards_or_batches(spark):
    docs = _phrase_docs(7)
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    expected = _plain(phrases.frequent_phrases(table, 10, shards=1))
    assert _plain(phrases.frequent_phrases(table.coalesce(1), 10, shards=3)) == expected


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_embedding_reports_over_a_folder(spark, scratch_dir):
    rng = random.Random(8)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(5)]) for k in range(120)] + [(200, None), (250, [math.nan] * 5), (300, [0.5, None, 0.0, 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    stored = {r[0]: r[1] for r in spark.read.parquet(f"{scratch_dir}/embeddings.parquet").collect()}
    steps = [(k, [math.floor(256 * x) for x in stored[k]]) for k in range(120)]
    assert _plain(queries.nearest_embeddings(spark, scratch_dir)) == _nearest(steps, [steps[k] for k in (0, 50, 100)], 5)

    white = queries.whitened_embeddings(spark, scratch_dir).collect()
    x = np.array([[math.floor(64 * v) + 1_000_000 for v in stored[k]] for k in range(120)])
    assert len(white) == 120 * 5 and {r["n"] for r in white} == {120}
    assert all(r["deviation"] == int(((120 * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()) for r in white)
    assert abs(sum(r["explained"] for r in white) / 120 - 1) < 1e-9
