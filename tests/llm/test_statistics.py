"""Operators that measure a whole corpus: phrases, the mix of sources and whitened vectors."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, SCHEMA, corpus, sentences
from tickpanel.llm import mixing, phrases, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, k: int) -> list[tuple]:
    """The same report from counters in memory."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size)), strict=False))
    for lang, own in counts.items():
        frequent, best = {p: a for p, a in own.items() if len(p) > 1 and a >= least}, []
        for p, a in frequent.items():
            if not any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                score, cut = min((10**6 * a * a // (own[p[:i]] * own[p[i:]]), i) for i in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:k])]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    pairs = sentences(21, 40, 6)
    texts = [*ODD, *(f"{pairs[i % 7]} {pairs[i % 11]}, {pairs[i % 3].upper()}\t{pairs[i % 5]}" for i in range(200)), *["the the the the"] * 12]
    rows = [(t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, ids int").repartition(5)
    got = phrases.best_phrases(*phrases.mine_phrases(docs), k=40).collect()
    wanted = plain_phrases(rows, 10, 40)
    assert len(wanted) > 60 and sorted(map(tuple, got)) == wanted


def test_word_sequences_are_restored_from_hash_and_remainder():
    ids = np.random.default_rng(3).integers(0, 2**64, (3, 1000), np.uint64)
    assert np.array_equal(phrases.restored(phrases.permuted(ids), ids[1:]), ids)


def mix(spark, texts, **options):
    docs = corpus(spark, texts)
    return mixing.plan_mix(docs, mixing.cycled_weights(docs), **options)


def test_sources_give_their_targets_to_the_word(spark):
    rows = mix(spark, [*ODD, *sentences(22, 300, 70), "word " * 9000]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and sum(d.words for d in r.draws) <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += sum(d.words for d in r.draws)
        target[r.source] = r.target
    order, weight, share = sorted(sizes, key=lambda s: (s is None, s)), dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5], strict=True)), dict.fromkeys(sizes, 0.0)
    assert order == ["s0", "s1", "s2", None] and len(rows) == 313
    while (rest := sum(sizes.values()) - sum(share.values())) > 1e-6:  # share what is left among those below their limit
        still = [s for s in sizes if share[s] < 3 * sizes[s]]
        share |= {s: min(3.0 * sizes[s], share[s] + rest * weight[s] / sum(weight[x] for x in still)) for s in still}
    assert target == pytest.approx(share) and all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    again = mix(spark, [*ODD, *sentences(22, 300, 70), "word " * 9000]).repartition(3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_texts_hold_the_words_drawn_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 200)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    plan = mix(spark, sentences(23, 300, 50)).cache()
    texts = mixing.mixed_texts(plan).collect()
    by_shard, whole = Counter(), {r.doc_id: r.text for r in plan.collect()}
    for r in texts:
        by_shard[r.shard] += r.words
        assert len(r.text.split()) == r.words and whole[r.doc_id].startswith(r.text)
    assert len(by_shard) == 6 and max(by_shard.values()) < 1.5 * min(by_shard.values())
    assert sum(by_shard.values()) == plan.select(F.explode("draws.words").alias("n")).agg(F.sum("n")).first()[0]


def test_a_tree_deals_every_block_once_in_any_parts():
    quotas = np.array([0, 1, 500, 70])
    dealt = [x for part in range(0, 13, 5) for x in mixing.shard_shares(quotas, 13, part, part + 5, 7)]
    assert sorted(shard for shard, _, _ in dealt) == list(range(13)) and {int(n.sum()) for _, _, n in dealt} <= {43, 44}
    for source, quota in enumerate(quotas):
        blocks = [b for _, first, n in dealt for b in range(first[source], first[source] + n[source])]
        assert sorted(blocks) == list(range(quota))


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 40)) * np.linspace(2, 1, 40) + 1
    x[50:90] = x[50]  # copies count once
    odd = [(600, None, 1), (601, [None] * 40, 1), (602, [float("nan")] * 40, 1), (603, [float("inf")] * 40, 1), (604, [1.0], 1), (605, [], 1), (None, x[0].tolist(), 1), (0, x[0].tolist(), 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())] + odd, "vec_id int, embedding array<double>, n int").repartition(4)
    fit = whitening.fit_whitening(table)
    scaled = np.floor(256 * x).astype(np.int64)
    once = np.unique(scaled, axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T.astype(float), bias=True))
    assert fit.n == len(once) == 561 and np.allclose(fit.variances, values[:-5:-1], rtol=1e-12) and fit.identity_error < 1e-9
    assert np.isclose(fit.total_variance, values.sum()) and np.allclose(np.abs((fit.axes * axes[:, :-5:-1]).sum(0)), 1, atol=1e-12)
    got = fit.apply(table).collect()
    assert len(got) == 602
    wanted = (scaled - once.mean(0)) @ fit.axes / np.sqrt(fit.variances)
    for r in got:
        i = r.vec_id or 0
        assert np.allclose(r.whitened, wanted[i], atol=1e-10) and int(r.deviation) == int(((fit.n * scaled[i] - once.sum(0)) ** 2).sum())


def test_whitening_of_vectors_that_hardly_vary(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e9]) for i in range(5)], "vec_id int, embedding array<double>")
    fit = whitening.fit_whitening(line)
    assert len(fit.variances) == 1 and int(fit.apply(line).where("vec_id = 4").first().deviation) == 25 * 5 * 512**2
    same = whitening.fit_whitening(line.where("vec_id = 1"))
    assert same.n == 1 and [list(r.whitened) for r in same.apply(line.where("vec_id = 1")).collect()] == [[]]
    assert whitening.fit_whitening(line.limit(0)).apply(line).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mix(none, mixing.cycled_weights(none)).count() == 0
    assert phrases.best_phrases(*phrases.mine_phrases(none)).count() == 0
    assert mix(spark, [None, "", " "]).where("size(draws) > 0").count() == 1  # the helper adds one row with words
