"""Corpus jobs against plain Python over small made-up rows: nulls, empty and very long texts, ties,
copies, empty tables and extra columns with clashing names."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from treelab.llm import (
    chunks,
    components,
    decontaminate,
    line_chunks,
    lookups,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    repeats,
    sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: plain, copied, edited, with shared passages, and odd ones."""
    rng = random.Random(7)
    found = [_sentence(rng, rng.randrange(20, 120)) for _ in range(25)]
    passage = _sentence(rng, 60)
    found += [found[0], found[0], found[1].upper(), found[2] + " more", "x " + found[2]]
    found += [f"{_sentence(rng, 30)} {passage} {_sentence(rng, 30)}" for _ in range(4)]
    found += [None, "", " \n\t ", "one two", "ONE two", "a" * 3000, "äöü ß" * 60, _sentence(rng, 20_000)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("en", "fr", None)[k % 3], ("s1", "s0", None, "s2")[k % 4], 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(5, k) for k in (9, 7, 6)] + [(3, 3), (None, 2)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 20 for k in range(20, 41)} | dict.fromkeys((5, 6, 7, 9), 5)
    assert len(found) == 25
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_filter_keeps_every_match_and_few_others(spark):
    rows = spark.range(20_000).select((F.col("id") * 7 - 5000).alias("k")).union(spark.sql("select cast(null as bigint)"))
    ids = spark.range(300).select((F.col("id") * 70 - 5000).alias("id"))
    found = [r.k for r in lookups.likely_in(rows, "k", ids).collect()]
    assert {k * 70 - 5000 for k in range(300)} <= set(found)
    assert len(found) < 320
    assert lookups.likely_in(rows, "k", ids.where("id is null")).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = {}
    for k, text in enumerate(texts):
        words = WORD.findall(_lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    clashing = docs.withColumns({"digest": F.lit(1), "component_id": F.lit("x"), "bands": F.lit(2)})
    wider = docs.withColumn("text", F.replace("text", F.lit(" "), F.lit("  ")))
    for table in (docs, clashing.union(clashing), docs.union(wider)):
        found = near_duplicates.near_duplicate_groups(table).collect()
        assert sorted(map(tuple, found)) == [(k, len(sets[k]), root[k], root[k] == k) for k in sets]
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_exhaustive_comparison_finds_links_between_groups():
    import numpy as np

    base = np.arange(100, dtype=np.uint64)
    sets = [base, np.sort(np.concatenate((base[:90], base[:10] + 500))), base + np.uint64(1000), base[:80]]
    assert near_duplicates.spanning_links([1, 2, 3, 4], [1, 2, 3, 4], [0, 0, 0, 0], sets, 75) == [(1, 2), (1, 4)]
    assert near_duplicates.spanning_links([1, 2, 3, 4], [1, 2, 3, 2], [0, 1, 1, 1], sets, 75) == [(1, 2)]


def test_benchmark_passages_match_every_window(spark, docs, texts, no_docs):
    rng = random.Random(1)
    long = texts[3].split()
    items = [(1, " ".join(long[5:30])), (2, "One, TWO"), (3, None), (4, "..."), (5, _sentence(rng, 15)), (1, " ".join(long[5:30])),
             (6, "w1"), (10, " ".join(long[8:19]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string").withColumn("hits", F.lit(1))
    folded = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = folded.findall(_lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(item))
    for part_bytes in (1 << 20, 200):  # one part, and several
        found = decontaminate.find_passages(docs, benchmark, part_bytes=part_bytes).collect()
        assert len(found) == len(texts)
        for row in found:
            words, hit, which = folded.findall(_lower(row["text"])), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) in windows:
                        hit |= set(range(k, k + size))
                        which |= windows[tuple(words[k:k + size])]
            assert row["n_words"] == len(words)
            assert {i for s in row["hits"] for i in range(s["start"], s["end"])} == hit
            assert row["items"] == sorted(which)
    assert decontaminate.decontaminate(docs, benchmark).columns == docs.columns
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.find_passages(no_docs, benchmark).count() == 0


def test_passages_of_items_without_an_id_are_found(spark, docs, texts):
    benchmark = spark.createDataFrame([(None, " ".join(texts[3].split()[:12])), (7, texts[4])], "item_id int, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert [tuple(s) for s in found[3]["hits"]] == [(0, 12)] and found[3]["items"] == [] and found[4]["items"] == ["7"]
    assert {3, 4}.isdisjoint(r["doc_id"] for r in decontaminate.decontaminate(docs, benchmark).collect())


def _removed_bytes(texts, length):
    seen, kept = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(data[p:p + length])
        kept[k] = bytes(b for p, b in enumerate(data) if p not in gone)
    return kept


def test_repeated_strings_match_every_window(docs, texts, no_docs):
    expected = _removed_bytes(texts, 100)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs.withColumn("runs", F.lit(0))).collect()}
    assert {k: bytes(r["kept"]) for k, r in found.items()} == expected
    assert repeats.remove_repeats(no_docs).count() == 0


def test_windows_across_slices(monkeypatch):
    import numpy as np

    data = np.frombuffer(_sentence(random.Random(2), 900).encode(), np.uint8)
    offsets = np.array([0, 50, 1700, 1700, len(data)])
    monkeypatch.setattr(repeats, "SLICE", 257)
    _, _, text, start, windows = repeats.window_runs(data, offsets)
    covered = Counter((t, s + k) for t, s, n in zip(text.tolist(), start.tolist(), windows.tolist(), strict=True) for k in range(n))
    assert covered == Counter((t, p) for t in range(4) for p in range(offsets[t + 1] - offsets[t] - 99))


def test_shared_chunks_survive_insertions(spark, docs, texts, no_docs):
    rng = random.Random(3)
    passage = _sentence(rng, 120, 5000)
    rows = [(1, _sentence(rng, 40, 5000) + passage), (2, _sentence(rng, 90, 5000)), (3, "inserted " + passage + _sentence(rng, 9, 5000)), (4, passage)]
    found = {r["doc_id"]: r for r in chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert bytes(found[2]["kept"]).decode() == rows[1][1] and not found[1]["spans"]
    assert len(found[3]["kept"]) < len(rows[2][1]) / 2 and len(found[4]["kept"]) < len(passage) / 2
    every = {r["doc_id"]: r for r in chunks.remove_repeated_chunks(docs).collect()}
    assert len(every) == len(texts) and not every[25]["kept"]  # a copy loses all its chunks
    assert chunks.remove_repeated_chunks(no_docs).count() == 0


def test_repeated_line_blocks(spark, no_docs):
    rng = random.Random(4)
    lines = [_sentence(rng, 8) for _ in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[:30], "other"])), (3, lines[0]), (4, None), (5, "\n\n\n\n"), (6, "\n\n\n\n"),
            (7, "\n".join(_sentence(rng, 5) for _ in range(30)))]
    found = {r["doc_id"]: r for r in line_chunks.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for k in (1, 3, 5, 6, 7):
        assert found[k]["text"] == dict(rows)[k] and not found[k]["removed"]
    kept = found[2]["text"].split("\n")
    assert found[4]["text"] == "" and found[2]["n_lines"] == 32
    assert kept[0] == "new" and kept[-1] == "other" and len(kept) < 20
    assert line_chunks.remove_repeated_blocks(no_docs).count() == 0


def test_short_passages_of_lines_are_removed(spark):
    rng = random.Random(8)
    own = lambda n: [_sentence(rng, 8, 5000) for _ in range(n)]
    passages = {n: own(n) for n in range(1, 9)}
    passages[5][2] = ""  # between paragraphs
    rows, expected = [], {}
    for n, passage in passages.items():
        before, after = own(n % 4), own(5)
        rows += [(n, "\n".join([*own(3), *passage, *own(2)])), (100 + n, "\n".join([*before, *passage, *after]))]
        expected[n] = (rows[-2][1], [])
        expected[100 + n] = ("\n".join(before + after), [(n % 4, n % 4 + n - 1)]) if n > 1 else (rows[-1][1], [])
    found = line_chunks.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["text"], [tuple(x) for x in r["removed"]]) for r in found} == expected


def test_shards_are_even_and_keep_copies_together(spark, docs, texts, no_docs):
    rng = random.Random(5)
    pairs = [(k, f"text {k // 2}" if k < 300 else f"single {k}", "en", "s", 0) for k in range(603)] + [(900 + k, "hot", "en", "s", 0) for k in range(300)]
    rng.shuffle(pairs)
    table = spark.createDataFrame(pairs, SCHEMA).withColumn("slot", F.lit("x"))
    found = sharding.shard_documents(table).collect()
    slots, where = defaultdict(list), defaultdict(set)
    for r in found:
        assert (r["size"], r["text_crc32"]) == (len(r["text"].encode()) + 1, zlib.crc32(r["text"].encode()))
        slots[r["shard"]].append(r["slot"])
        where[r["text"]].add(r["shard"])
    assert {len(v) for v in slots.values()} == {112, 113} and len(slots) == 8
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert len(where["hot"]) <= 5  # more than a shard holds
    assert sum(len(where[f"text {k}"]) == 1 for k in range(150)) > 140
    assert sorted(r["doc_id"] for r in sharding.shard_documents(docs.union(docs)).collect()) == sorted([*range(len(texts))] * 2)
    assert sharding.shard_documents(no_docs).count() == 0


def test_swaps_and_room_bound_the_moves():
    assert sharding.grant_moves({(0, 1): 5, (1, 0): 3, (2, 1): 4}, [0, 3, 0]) == {(0, 1): 4, (1, 0): 3, (2, 1): 2}


def _targets(sizes):
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted((s for s in sizes if s is not None)) + [None] * (None in sizes))}
    rest, free, found = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        level = rest / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not over:
            return found | {s: weights[s] * level for s in free}
        for s in over:
            found[s], rest = 2 * sizes[s], rest - 2 * sizes[s]
        free -= over


def test_mix_meets_its_targets(docs, texts, no_docs):
    mixed = mixing.mix_sources(docs.withColumn("target", F.lit("x")), block_words=64)
    found = mixed.collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and r["taken"] <= 2 * r["size"]
        assert r["taken"] == sum(c["words"] for c in r["copies"]) and all(0 <= c["shard"] < 8 for c in r["copies"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    expected = _targets(sizes)
    for r in found:
        assert r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), block_words=64)
    assert {(r["doc_id"], str(r["copies"])) for r in found} == {(r["doc_id"], str(r["copies"])) for r in again.collect()}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_split_tree_draws_hypergeometric_counts(spark):
    quotas = spark.createDataFrame([(0, 60), (1, 30), (2, 0), (3, 11)], "source_no int, blocks bigint")
    leaves = [mixing.split_quotas(quotas, 5, seed).collect() for seed in range(12)]
    for rows in leaves:
        total, by_source = Counter(), Counter()
        for r in rows:
            assert r["blocks"] >= 0
            total[r["shard"]] += r["blocks"]
            by_source[r["source_no"]] += r["blocks"]
        assert by_source == {0: 60, 1: 30, 2: 0, 3: 11} and set(total.values()) <= {20, 21}
    chances = spark.range(2000).select(mixing.hypergeometric(F.lit(30), F.lit(100), F.lit(20), (F.col("id") + 0.5) / 2000).alias("n"))
    mean, spread = chances.agg(F.avg("n"), F.var_pop("n")).first()
    assert mean == pytest.approx(6, abs=0.02) and spread == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, abs=0.05)


def _statistics(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_statistics_and_outliers(spark, docs, no_docs):
    rng = random.Random(6)
    good = [(k, _sentence(rng, rng.randrange(30, 300)), "en", "s", 0) for k in range(60)]
    junk = [(100 + k, " ".join(f"w{rng.randrange(99)}%%%" for _ in range(80)), "en", "s", 0) for k in range(12)]  # made-up noise
    odd = [(200, "a b\na b\n\nc d e f g h i", "en", "s", 0), (201, "x y z u v " * 4, "en", "s", 0)]
    table = spark.createDataFrame(good + junk + odd, SCHEMA).unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1000))
    found = quality.judge_documents(table.withColumn("kept", F.lit(1)))
    for r in found.collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == _statistics(r["text"])
        if r["doc_id"] < 200:
            assert r["kept"] == (r["doc_id"] < 100), r["distance"]
        assert not (r["base_failed"] and r["kept"])
    assert quality.drop_outliers(docs).columns == docs.columns
    assert quality.judge_documents(no_docs).count() == 0


#: The same patterns with plain quantifiers.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def _spans(text):
    found = []
    for no, (kind, pattern) in enumerate(PLAIN.items(), 1):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), no, m.end(), kind))
    return sorted(found)


def test_personal_data(spark, docs, no_docs):
    # Addresses, numbers and ids made up for the test.
    made_up = [None, "", "a@b.c_d@e.f-g@h.i.", "1.2.3.4.5.6.7.8 1.2.3 0001.2.3.4 256.1.1.1", "é4111 1111 1111 1111x +1 (017) 555-7713.",
               "Mail: al@x.org", "mail: cy@x.org", "so mail: di@y.org", "Mail: q77-1234 and code: q77-9999", "9" * 50_000, "a" * 50_000 + "@",
               "1-" * 30_000, "x@" + "y." * 30_000]
    table = spark.createDataFrame(list(enumerate(made_up)), "doc_id bigint, text string").withColumn("spans", F.lit(1))
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table).collect()}
    for k, text in enumerate(made_up):
        assert [tuple(s) for s in found[k]["base"]] == _spans(text)
    assert [tuple(s) for s in found[8]["spans"]] == [(6, 5, 14, "id")]
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_labels_are_learned_from_spaced_numbers(spark):
    # Numbers made up for the test.
    texts = [f"Phone: +1 (521) 555-62{k} now" for k in range(10, 16)] + ["Phone: 555-6210", "Phone: 030 1234567 or so", "Phone: DE89 3704 0044 0532 0130 00 it is",
             "Phone: GB29 NWBK 6016 1331 9268 19", "Room: 555-6210", "Phone: 1 2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "id"]
             for r in personal_data.find_personal_data(rows).collect()}
    assert {k: v for k, v in found.items() if v} == {6: ["555-6210"], 7: ["030 1234567"], 8: ["DE89 3704 0044 0532 0130 00"],
                                                     9: ["GB29 NWBK 6016 1331 9268 19"]}


def test_contexts_are_learned_from_the_words_around_seeds(spark):
    # Numbers made up for the test.
    texts = ([f"You can call me at +1 (521) 555-62{k}, any time." for k in range(10, 50)]
             + [f"Or ask: +1 (521) 555-63{k} is my number" for k in range(10, 30)]
             + ["You can call me at 555-6210. Any time.", "Then 030 1234567 is my number", "The part is 555-6210, any time", "We sold 555-6210 in May",
                "call me at noon", "1 " * 50_000, "a b " * 50_000, "1 ABCD " * 30_000])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "id"]
             for r in personal_data.find_personal_data(rows).collect()}
    assert {k: v for k, v in found.items() if v} == {60: ["555-6210"], 61: ["030 1234567"]}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a><li><a href="/x">More links</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="content"><article><h1>A&amp;B</h1><p><b>First  words</b> here<br><p>Second &lt;block&gt; with <a href="/y">a link</a>.</p>%s
</article><aside>Related</aside><section class="comments"><p>I disagree with all of it, and so on and on and on.</p></section></div>
<footer>&copy; 2020</footer></body></html>"""


def test_page_text(spark):
    more = "<p>" + "text " * 40
    expected = "A&B First words here Second <block> with a link. " + ("text " * 40).strip()
    rows = [(1, "u", PAGE % more), (2, "v", None), (3, None, ""), (4, "w", "just text"), (5, "x", "<div>" * 5000 + "deep"), (1, "u", PAGE % more)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("text", F.lit(1))
    found = page_text.extract_pages(pages).collect()
    assert [(r["page_id"], r["text"]) for r in found] == [(1, expected), (2, ""), (3, ""), (4, "just text"), (5, "deep"), (1, expected)]
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def _paragraphs(name, count, words=60):
    return [f"{name}{k} " + "text " * words + "end." for k in range(count)]


def _page(content, link='<a href="/more">More</a>'):
    return f'<body><nav><a href="/">Home</a></nav><div class="xq">We value you.</div><div><{content}</div><p>All rights reserved. {link}</p></body>'


@pytest.mark.parametrize("container", ["article", "div"])
def test_page_text_keeps_every_part_of_an_article(container):
    tagged = lambda tag, texts: "".join(f"<{tag}>{text}</{tag}>" for text in texts)
    one, two, items = _paragraphs("one", 6), _paragraphs("two", 4), _paragraphs("item", 12, 12)
    linked = 'See <a href="/y">this page</a> too.'
    sections = (f"{container}><h1>Title</h1><section><h2>First</h2>{tagged('p', one)}</section><section><h2>Second</h2>{tagged('p', [*two, linked])}"
                f"</section><table><tr><td>a<td>b<tr><td>c<td>d</table><section><h2>End</h2><p>Short.</p></section></{container}>")
    assert page_text.main_text(_page(sections)) == " ".join(["Title First", *one, "Second", *two, "See this page too. a b c d End Short."])
    listed = f"{container}><h1>Title</h1>{tagged('p', [*two, linked])}<ul>{tagged('li', items)}</ul></{container}>"
    assert page_text.main_text(_page(listed)) == " ".join(["Title", *two, "See this page too.", *items])


def test_page_text_leaves_notices_out_of_pages_without_links():
    texts = _paragraphs("one", 5)
    content = "article><h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in texts) + "</article>"
    assert page_text.main_text(_page(content, link="")) == " ".join(["Title", *texts])


def test_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "never in any text at all, or so one hopes, today")], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(found.columns) and 0 < found.count()


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 100_000 + "</b>" * 100_000, "<!" * 300_000, "<a\"" * 300_000,
                                  "<b>" * 100_000 + "<div></div>" * 100_000, "<li><ul>" + "<div>" * 100_000 + "<li></li>" * 100_000,
                                  "<div>" * 100_000 + "<header></header>" * 100_000])
def test_broken_pages_take_time_in_proportion(page):
    """Unclosed tags, stray end tags and deep nesting, made up for the test."""
    begin = time.monotonic()
    page_text.main_text(page)
    assert time.monotonic() - begin < 20


def test_share_boxes_and_discussions_are_no_article_text():
    page = ("<body><article><h1>Title</h1>" + "<p>The town opened its new bridge on Monday after two years of work.</p>" * 5
            + '<div class="share-buttons">Post this</div></article><section class="discussion">I like bridges.</section></body>')
    text = page_text.main_text(page)
    assert text.startswith("Title The town") and "Post this" not in text and "I like" not in text


def test_rows_without_or_with_shared_ids_are_documents_of_their_own(spark):
    rng = random.Random(31)
    texts = [_sentence(rng, 40) for _ in range(3)]
    rows = [(None, texts[0], "en", "a", 1), (5, texts[1], "en", "a", 1), (5, texts[2], "en", "a", 1), (5, texts[2], "en", "a", 1), (None, None, None, None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, set(rows)))


@pytest.mark.parametrize("single", [0, 1, 4, 8])
def test_pairs_meet_whatever_rows_are_free(spark, single):
    rows = [(k, f"text {k // 2}") for k in range(4000)] + [(10_000 + k, f"alone {k}") for k in range(single)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    shards = {r["doc_id"]: r["shard"] for r in placed.select("doc_id", "shard").collect()}
    together = sum(shards[k] == shards[k + 1] for k in range(0, 4000, 2))
    sizes = Counter(shards.values())
    assert together > 0.95 * 2000 and max(sizes.values()) - min(sizes.values()) <= 1
