"""Operators on vectors and captures, and the whole pipeline."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

import corpus_pipeline
from tests.llm.corpus import ODD, corpus, sentences
from tickpanel.llm import neighbours
from tickpanel.llm.components import connected_components
from tickpanel.llm.neighbours import nearest
from tickpanel.llm.revisits import canonical_url, resolve_revisits


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 9000)] + 0.3 * rng.normal(size=(9000, 16))
    x[100:160] = x[100]  # repeated vectors tie
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    odd = [(9000, None, 1), (9050, [0.0] * 16, 1), (9100, [float("nan")] * 16, 1), (9150, [None] * 16, 1), (9200, [1.0], 1), (None, [1.0] * 16, 1)]
    odd += [rows[0], rows[0], rows[1], rows[50], *rows[2000:2100]]  # repeated rows count once
    got = nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, part int"), "vec_id % 50 = 0").collect()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 9000, 50))
    for q, best in found.items():
        near = unit @ unit[q]
        near[q] = -2
        wanted = np.lexsort((np.arange(9000), -near.round(12)))[:5].tolist()
        assert [r for r, _, _ in sorted(best)] == [1, 2, 3, 4, 5] and all(abs(near[i] - s) < 1e-12 for _, i, s in best)
        hits += len({i for _, i, _ in best} & set(wanted))
        assert q not in (100, 150) or [i for _, i, _ in sorted(best)] == wanted
    assert hits >= 0.95 * 5 * len(found)


def test_parts_and_queries_that_are_split_give_the_same_neighbours(spark, monkeypatch):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(np.random.default_rng(2).normal(size=(600, 8)).tolist())], "vec_id int, embedding array<double>")
    whole = nearest(rows, "vec_id % 3 = 0").orderBy("query_id", "rank").collect()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 70)
    assert len(whole) == 1000 and nearest(rows, "vec_id % 3 = 0").orderBy("query_id", "rank").collect() == whole


def test_few_vectors_give_all_candidates(spark):
    rows = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(3)], "vec_id int, embedding array<float>")
    assert [(r["rank"], r.vec_id) for r in nearest(rows, "vec_id = 0").collect()] == [(1, 1), (2, 2)]
    assert nearest(rows.limit(0), "vec_id = 0").count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(500, 500), (7, None), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 400)}


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(hours=12 * n)
    page = "HTTP://www.Example.com:80/a/?b=2&a=1#top"
    rows = [
        (1, page, day(0), False, {"ETag": "x", "Content-Type": "text/html", "Age": "0"}, "old"), (2, page, day(3), False, {"ETag": "y", "Last-Modified": "m"}, "new"),
        (3, "https://example.com/a?a=1&b=2", day(1), True, {"etag": "x", "content-type": "none", "age": "9"}, None), (4, page, day(9), True, {"ETag": 'W/y'}, None),
        (5, page, day(9), True, {"ETag": "x"}, None), (6, page, day(0), True, {"ETag": "x"}, None), (7, page, day(8), True, {"Last-Modified": "m"}, None), (8, page, day(8), True, None, None),
        (9, None, day(8), True, {}, None), (10, page, None, True, {}, None), (2, page, day(3), False, {"ETag": "y", "Last-Modified": "m"}, "new"),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame([(*r, 1) for r in rows], "record_id int, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>, payload string, block int")).collect()}
    assert {k: (r.outcome, r.payload) for k, r in got.items()} == {3: ("resolved", "old"), 4: ("resolved", "new"), 5: ("changed", None), 6: ("unknown", None), 7: ("resolved", "new"),
                                                                8: ("resolved", "new"), 9: ("unknown", None), 10: ("unknown", None)}
    assert got[3].headers == {"etag": "x", "content-type": "text/html", "age": "9"}
    urls = spark.createDataFrame([(page,), ("example.com/a//?a=1&b=2",)], "url string").select(canonical_url("url").alias("u")).collect()
    assert [r.u for r in urls] == ["example.com/a?a=1&b=2"] * 2


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    # Made-up texts; "blorks" stands for an insult, and the address belongs to nobody.
    clean, item = sentences(11, 60, 80), sentences(12, 1, 30)[0]
    texts = [*clean, *(f"{s} you blorks" for s in sentences(13, 20, 60)), clean[5], f"{sentences(14, 1)[0]} {item}", f"{sentences(15, 1, 50)[0]} write to some.one@mail.example.com", *ODD]
    corpus(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 80)) for i in range(80)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == spark.read.parquet(f"{scratch}/documents.parquet").columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) <= set(kept) and not set(range(60, 82)) & set(kept)
    assert docs.where("doc_id = 0").count() == 1 and kept[82].endswith("write to [EMAIL]")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)
