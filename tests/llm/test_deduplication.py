"""Copies, near copies and repeated passages against brute force, on made-up words."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from hostlens.llm import repeat_removal, shingle_join
from hostlens.llm.components import connected
from hostlens.llm.exact_dedup import group_copies
from hostlens.llm.repeat_removal import remove_repeats


def words(rng, count):
    return [rng.choice("ab cde fgh ijkl mno pqr stuv wx yz Äpfel 12".split()) + str(rng.randrange(60)) for _ in range(count)]


def odd_texts():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one", "\x00a\x00", "x" * 5000]
    for size in (12, 40, 150, 150):
        base = words(rng, size)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 9, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    return texts


def test_exact_copies(documents):
    texts = odd_texts()
    for largest, pick in ((False, min), (True, max)):
        rows = {r.doc_id: r for r in group_copies(documents(texts), largest).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
            assert rows[i][1:] == (pick(same), len(same), pick(same) == i, hashlib.sha256((text or "").encode()).hexdigest())
    assert group_copies(documents(texts).where("false")).count() == 0
    assert group_copies(documents([(None, "a"), (1, "a"), (1, "a")])).select("keep_id", "group_size").collect() == [(1, 2), (1, 2)]


def linked_groups(texts, size, percent):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_copies(documents, monkeypatch):
    texts = odd_texts()
    docs = documents(texts)
    for few in (256, 1):  # with 1, all groups go through the rounds for large groups
        monkeypatch.setattr(shingle_join, "FEW", few)
        for size, percent in ((3, 90), (5, 80)):
            rows = {r[0]: tuple(r[1:]) for r in shingle_join.group_similar(docs, size, percent).collect()}
            assert rows == linked_groups(texts, size, percent)
    assert shingle_join.group_similar(docs.where("false")).count() == 0


def test_entries_cross_the_network_once(spark, monkeypatch):
    plans, store = [], shingle_join.stored

    def watched(df, name, *rest):
        if name == "pairs":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name, *rest)

    monkeypatch.setattr(shingle_join, "stored", watched)
    # Groups: 1 with two sets, 2 with one, 3 whose sets are all linked to a common first.
    entries = [(1, 10, 5, True), (1, 11, 7, False), (2, 10, 5, True), (3, 12, 1, False), (3, 13, 2, False)]
    entries = spark.createDataFrame(entries, "entry long, key long, rank long, far boolean")
    sets = spark.createDataFrame([(10, "a b c d e", 1, b"1"), (11, "a b c d e", 1, b"1")], "key long, text string, size long, sketch binary")
    links = shingle_join.link_sets(entries, sets, 5, 80).collect()
    assert [{r.a, r.b} for r in links] == [{10, 11}]
    assert len(plans) == 1 and plans[0].count("hashpartitioning(entry") == 1


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (35, 40), (7, 7)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def check_repeats(documents, texts):
    rows = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        assert rows[i][1:6] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)


def test_repeated_passages(documents):
    texts = odd_texts()
    texts += [texts[-1][10:400] + "é" + texts[12], "ab" * 300, texts[20][100:199], texts[20][100:200]]
    check_repeats(documents, texts)
    assert remove_repeats(documents(texts).where("false")).count() == 0


def test_runs_are_made_in_turns(documents, monkeypatch):
    stores, store = [], repeat_removal.stored

    def watched(df, name, *rest):
        found = store(df, name, *rest)
        if name == "repeats":
            stores.append({(r.doc_id, at) for r in found.collect() for at in range(r.start, r.stop)})
        return found

    monkeypatch.setattr(repeat_removal, "stored", watched)
    monkeypatch.setattr(repeat_removal, "BUCKET_BYTES", 2_000)
    check_repeats(documents, odd_texts())
    assert len(stores) > 1 and all(len(part) < len(set.union(*stores)) for part in stores)


def test_suffix_runs_are_compact_and_made_bucket_by_bucket():
    rng = random.Random(8)
    data = np.frombuffer(" ".join(words(rng, 60_000)).encode(), np.uint8)
    offsets, ids = np.array([0, len(data)]), np.array([7])
    owner, at, low, high, prints = repeat_removal.anchors(data, offsets)
    found = np.stack((at, low, high, owner, (prints % np.uint64(64)).astype(np.int64)))
    tracemalloc.start()
    runs = dict(repeat_removal.coded_runs(data, offsets, ids, found, []))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    merged = list(repeat_removal.merge([repeat_removal.Run(run) for run in runs.values()]))
    suffixes = [suffix for _, suffix, _ in merged]
    assert len(runs) == 64 and len(suffixes) == len(at) and suffixes == sorted(suffixes)
    assert sum(map(len, runs.values())) < 0.6 * sum(map(len, suffixes))
    assert peak < 1.5 * sum(map(len, suffixes))


def test_runs_hold_only_text_that_windows_cover():
    data = np.frombuffer(" ".join(words(random.Random(9), 3_000)).encode(), np.uint8)
    offsets, ids = np.array([0, len(data)]), np.array([7])
    owner, at, low, high, _ = repeat_removal.anchors(data, offsets)
    (_, run), = repeat_removal.coded_runs(data, offsets, ids, np.stack((at, low, high, owner, owner)), [])
    suffixes = [suffix for _, suffix, _ in repeat_removal.merge([repeat_removal.Run(run)])]
    assert sum(len(suffix) - 1 for suffix in suffixes) == (high - low + repeat_removal.WINDOW).sum()


def test_spans_that_touch_are_united():
    spans = [(2, 5, 9), (1, 40, 50), (1, 0, 10), (1, 10, 20), (1, 12, 15), (1, 21, 30)]
    assert repeat_removal.united(spans) == [(1, 0, 20), (1, 21, 30), (1, 40, 50), (2, 5, 9)]


def test_frequent_sentence_does_not_fill_a_task(documents, monkeypatch):
    compare = repeat_removal.repeats_of

    def compare_few(group):
        assert len(group) <= 20
        return compare(group)

    monkeypatch.setattr(repeat_removal, "repeats_of", compare_few)
    monkeypatch.setattr(repeat_removal, "FEW", 20, raising=False)
    monkeypatch.setattr(repeat_removal, "BUCKET_BYTES", 10_000)
    rng = random.Random(5)
    sentence = " This made-up sentence stands in every one of the texts. "
    texts = [" ".join(words(rng, 20)) + sentence + " ".join(words(rng, 20)) for _ in range(60)]
    texts += [texts[i][40:40 + size] + texts[i + 1][-90:] for i, size in enumerate((120, 150, 180, 200))]
    check_repeats(documents, odd_texts() + texts)


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_sketches_never_part_similar_sets(percent):
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 2, 7, 60, 900, 5000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for kept in (1.0, 0.97, 0.9, 0.5):
            added = rng.integers(0, 1 << 63, int(size * (1 - kept)), dtype=np.uint64)
            sets.append(np.unique(np.concatenate((base[:max(1, int(size * kept))], added))))
    sets.sort(key=len)
    sizes = np.array([len(x) for x in sets])
    links = shingle_join.link_close(np.arange(len(sets)), sizes, [shingle_join.sketch(x) for x in sets], percent)
    component = list(range(len(sets)))
    for a, b in links:
        component = [component[a] if c == component[b] else c for c in component]
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                assert component[a] == component[b]
    assert len(set(component)) >= 5  # unrelated sets stay apart
