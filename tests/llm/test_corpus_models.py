"""Whitening, dataset manifests and text scores against direct computations on small tables."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm import context_tree, manifest
from hostlens.llm.whitening import largest_eigenvalues, leading_components, tridiagonal, whiten


# ---- whitening

def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, n int, component string")


def test_eigenvectors_of_hard_matrices():
    random = np.random.default_rng(5)
    turned = np.linalg.qr(random.standard_normal((9, 9)))[0]
    for values in ([9, 9, 9, 4, 4, 1, 1, 0, 0], [5, 5 - 1e-9, 3, 2, 1, 1, 1, 1, 0], [1] * 9, [1, 0, 0, 0, 0, 0, 0, 0, 0]):
        for matrix in (np.diag(np.array(values, float)), turned * values @ turned.T):
            found, basis = leading_components((matrix + matrix.T) / 2, 4)
            count = min(4, sum(v > 0 for v in values))
            assert np.allclose(found, values[:count], atol=1e-12 * 9)
            assert np.allclose(basis.T @ basis, np.eye(count), atol=1e-12)
            assert np.allclose(matrix @ basis, basis * found, atol=1e-11)
    matrix = turned * np.arange(9) @ turned.T
    diagonal, below, _ = tridiagonal(matrix)
    assert np.allclose(largest_eigenvalues(diagonal, below, 9), np.arange(9)[::-1], atol=1e-12)
    assert len(leading_components(np.array([[2.0]]), 4)[0]) == 1


def test_whitening_equals_a_direct_computation(spark):
    random = np.random.default_rng(3)
    data = (random.standard_normal((300, 6)) * [5, 3, 2, 1, 1, 1]).round(3)
    rows = list(enumerate(data.tolist())) + [(900, data[0].tolist()), (900, data[0].tolist()), (None, data[1].tolist())]
    odd = [(901, None), (902, []), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [1.0, 2.0])]
    found = whiten(vectors(spark, rows + odd)).collect()
    assert len(found) == 4 * len(rows)
    x = np.unique(np.floor(data * 256), axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    sums = x.sum(axis=0)
    for row in found:
        if row.vec_id is None:
            continue
        own = np.floor(data[row.vec_id % 900] * 256)
        k = row.component - 1
        assert row.n == len(x) and row.deviation == int(((len(x) * own - sums) ** 2).sum())
        assert abs(abs(row.whitened) - abs((own - sums / len(x)) @ basis[:, k] / math.sqrt(values[k]))) < 1e-9
        assert math.isclose(row.explained, values[k] / values.sum(), rel_tol=1e-9) and row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(vectors(spark, [(1, None)])).count() == 0
    one_way = whiten(vectors(spark, [(1, [1e9, 2.0]), (2, [-1e9, 2.0]), (3, [3e9, 2.0])])).collect()
    assert {r.vec_id: r.deviation for r in one_way} == {1: 0, 2: None, 3: None}  # too large for a long


# ---- manifest

def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def way_up(nodes, at):
    """Root over a list of digests, and the digests beside the way up from one of them."""
    beside = []
    while len(nodes) > 1:
        start = at // 16 * 16
        beside.append((at - start, nodes[start:at] + nodes[at + 1:start + 16]))
        nodes, at = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], beside


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_equal_a_plain_tree(spark, height):
    # With one level a block, the tree recurses over several levels of blocks.
    rows = [(i, f"s{i % 3}" if i % 7 else None, "en", i, f"Text É {i}") for i in range(700)]
    rows += [(1000 + i, f"only {i}", None, None, None if i else "") for i in range(20)] + [(2000, "", "en", 0, "A")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, root string, total int")
    found = {r.doc_id: r for r in manifest.prove_documents(docs, F.when(F.col("doc_id") % 5 == 0, F.lower("text")), height).collect()}
    assert len(found) == len(rows)
    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [leaf(r, r[4]) for r in by_source[s]] for s in sources}
    subroots = [way_up(trees[s], 0)[0] for s in sources]
    for s, source in enumerate(sources):
        root, upper = way_up(subroots, s)
        for i, row in enumerate(by_source[source]):
            way = way_up(trees[source], i)[1] + upper
            node = leaf(row, row[4].lower() if row[0] % 5 == 0 and row[4] else row[4])
            for place, beside in way:
                node = h("".join(beside[:place] + [node] + beside[place:]))
            assert tuple(found[row[0]]) == (row[0], trees[source][i], subroots[s], root, h("".join("".join(b) for _, b in way)),
                                            node, node == root)


def test_proofs_of_odd_tables(spark, documents):
    docs = documents([(None, "a"), (None, "a"), (1, None), (1, None), (1, "b")]).withColumn("n_chars", F.lit(None).cast("long"))
    found = manifest.prove_documents(docs).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    one = manifest.prove_documents(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == h("")
    assert manifest.prove_documents(docs.where("false")).count() == 0


def test_places_are_a_permutation():
    for levels in range(1, 6):
        places = np.concatenate([manifest.address(levels, d, np.arange(16 ** d)) for d in range(levels)])
        assert sorted(places) == list(range(manifest.nodes_in(levels)))


# ---- text scores

DEPTH = context_tree.CONTEXT_BYTES


def spelled(words):
    """Every byte of the words of one text with the bytes before it, which reach back to the word before at most."""
    pairs = []
    for last, word in zip(["\n", *words], words):
        letters = (b" " * DEPTH + last.encode() + b" ")[-DEPTH:] + word.encode() + b" "
        pairs += [(letters[i - DEPTH:i], letters[i]) for i in range(DEPTH, len(letters))]
    return pairs


def tree_score(learned, words):
    """log10 probability of a text, by weighting the whole context tree of other texts directly."""
    seen = Counter(pair for text in learned for pair in spelled(text))

    def counts(context, node):
        zeros = ones = 0
        for (before, byte), n in seen.items():
            k = node.bit_length() - 1
            if before.endswith(context) and (1 << k | byte >> (8 - k)) == node:
                ones, zeros = (ones + n, zeros) if byte >> (7 - k) & 1 else (ones, zeros + n)
        return zeros, ones

    def estimate(zeros, ones):
        return math.exp(math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)) / math.pi

    def weighted(context, node):
        own = estimate(*counts(context, node))
        if len(context) == DEPTH:
            return own
        longer = {before[-len(context) - 1:] for before, _ in seen if before.endswith(context)}
        return (own + math.prod(weighted(c, node) for c in longer)) / 2

    def one(context, node, depth=0):
        zeros, ones = counts(context[DEPTH - depth:], node)
        here = (ones + .5) / (zeros + ones + 1)
        if depth == DEPTH or not sum(counts(context[DEPTH - depth - 1:], node)):
            return here
        share = estimate(zeros, ones) / 2 / weighted(context[DEPTH - depth:], node)
        return share * here + (1 - share) * one(context, node, depth + 1)

    total = 0
    for context, byte in spelled(words):
        for k in range(8):
            p = one(context, 1 << k | byte >> (8 - k))
            total += math.log10(p if byte >> (7 - k) & 1 else 1 - p)
    return total


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_scores_equal_a_direct_computation(documents, block_bytes):
    texts = ["the cat the\x0bhat", "The  that\tCAT", None, "", " \n", "é the", "hat dog"]
    learned = [re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()) + ["\n"] for t in texts[:-1]]
    tokens = Counter(w for t in learned for w in t)
    rows = context_tree.score_corpus(documents(texts).coalesce(1), F.col("doc_id") == 6, block_bytes).orderBy("doc_id").collect()
    for row, words in zip(rows, [*learned, ["hat", "dog", "\n"]], strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in tokens for w in words), tokens.total())
        assert math.isclose(row.base_score, sum(math.log10((tokens[w] + 1) / (tokens.total() + len(tokens) + 1)) for w in words))
        assert math.isclose(row.score, tree_score(learned, words), rel_tol=1e-7)
    assert rows[6].held_out and not rows[0].held_out and rows[3].bits_per_byte is None


def test_scores_tell_known_language_from_noise(documents):
    rng = random.Random(2)
    parts = ["stone", "river", "wood", "field", "bridge"]
    texts = [" ".join("".join(rng.choices(parts, k=2)) for _ in range(60)) for _ in range(60)]
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(60)) for _ in range(10)]
    rows = context_tree.score_corpus(documents(texts + noise), F.col("doc_id") >= 50).orderBy("doc_id").collect()
    unseen, strange = rows[50:60], rows[60:]
    assert max(r.bits_per_byte for r in unseen) < 1 < 3 < min(r.bits_per_byte for r in strange)


def test_scores_of_odd_tables(documents):
    docs = documents([(None, "a b"), (3, "a"), (3, "a"), (4, "long " * 50_000)])
    found = context_tree.score_corpus(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in found) == [2, 2, 3, 50_001]
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in context_tree.score_corpus(docs, F.lit(True)).collect())
    assert context_tree.score_corpus(docs.where("false"), F.lit(True)).count() == 0


def test_scores_are_kept_apart_from_the_contexts_behind_them(documents):
    result = context_tree.score_corpus(documents(["some words here", "other words there"]), F.lit(False))
    read = {path.split("/hostlens-tables/")[1].split("/")[0].rsplit("-", 1)[0] for path in result.inputFiles()}
    assert "spelling-scores" in read and "contexts" not in read


def test_facts_are_found_before_they_go_to_the_blocks(documents):
    plan = context_tree.score_corpus(documents(["some words here", "other words there"]), F.lit(False))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(of_block" in plan and "hashpartitioning(block" in plan
    assert "Join" not in plan
