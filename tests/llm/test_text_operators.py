"""Operators on single texts and groups of documents, each against a plain Python version of the same rule."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import ODD, SCHEMA, corpus, sentences
from tickpanel.llm import chat, decontamination, language, packing, personal_data, simhash, token_counts, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    items = [*sentences(1, 6, 25), "Just three words", None, "", "one"]
    texts = [*ODD, *sentences(2, 20), *(f"{a} {b.upper()} {a}" for a, b in zip(sentences(3, 6), items[:6], strict=True)), "so JUST, three words", items[0][:80], items[1] + " " + items[2] * 2]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)] + [(99, items[0], 1)], "item_id int, text string, shingle int")
    windows = defaultdict(set)
    for i, text in [*enumerate(items), (99, items[0])]:
        for at in range(max(len(words(text)) - 10, 0) + 1 if words(text) else 0):
            windows[tuple(words(text)[at:at + 10])].add(str(i))
    got = decontamination.find_passages(corpus(spark, texts), table).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        own, hit, found = words("no id" if row.doc_id is None else texts[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(found))


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(own[i:i + 3]) for i in range(max(len(own) - 2, 1))] if own else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def test_near_duplicates_equal_all_pairs(spark):
    base = sentences(4, 15, 200)
    texts = [*ODD, *base, *(t.replace(t.split()[50], "changed", 1) for t in base), *base[:5]]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)} | {None: plain_fingerprint("no id")}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min((root[a], root[b]), key=lambda x: (x is None, x))
    got = simhash.near_duplicates(corpus(spark, texts)).collect()
    assert len(got) == len(texts) + 2
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], root[r.doc_id]) for r in got)
    assert len({r.first_key for r in got}) == len(set(root.values()))


def test_links_of_fingerprints_up_to_two_bits(spark):
    rng = np.random.default_rng(5)
    prints = {0, -1}
    for x in rng.integers(-2**63, 2**63 - 1, 40).tolist():
        flipped = np.array(x, np.int64)
        prints.add(x)
        for bit in rng.integers(0, 64, 4):
            flipped ^= np.left_shift(np.int64(1), np.int64(bit))
            prints.add(int(flipped))
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    groups = {f: {f} for f in prints}
    for a in prints:
        for b in prints:
            if near(a, b) and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for x in groups[b]:
                    groups[x] = groups[a]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in prints], "f bigint")).collect()
    assert all(near(r.a, r.b) for r in links)
    linked = {r.a: r.component for r in simhash.connected_components(simhash.fingerprint_links(spark.createDataFrame([(f,) for f in prints], "f bigint"))).withColumnRenamed("node", "a").collect()}
    assert all(linked.get(f, f) == min(groups[f]) for f in prints)


def test_token_counts_and_cuts_equal_the_tokenizer(spark, tokenizer):
    texts = [*ODD, *sentences(6, 20), "it's we'll 'sab  x\n\ny", "été " * 300]
    plain = Tokenizer.from_file(tokenizer)
    got = corpus(spark, texts).select("doc_id", "text", token_counts.count_tokens("text", tokenizer, 50).alias("t")).collect()
    for row in got:
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.t.n_tokens == len(ids)
        assert plain.encode((row.text or "")[:row.t.cut], add_special_tokens=False).ids == (ids[:50] if row.t.cut < len(row.text or "") else ids)
    table = token_counts.PrefixCounts(texts[12], tokenizer)
    ids = plain.encode(texts[12], add_special_tokens=False)
    assert [table.tokens(n) for n in range(60)] == [sum(end <= n for _, end in ids.offsets) for n in range(60)]
    assert table.tokens(table.longest(7)) == 7 and table.longest(0) == 0


def test_every_prefix_counts_the_tokens_it_has_alone(spark, tokenizer):
    texts = [*(t and t[:150] for t in ODD), *sentences(6, 10), "hello we're  they'll \n\n x're   y\x1c z", "a  <|endoftext|><|endoftext|>!<|endoftext|>", "=" * 90 + "aaaaabababa"]
    plain = Tokenizer.from_file(tokenizer)
    for row in corpus(spark, texts).select("text", token_counts.prefix_table("text", tokenizer).alias("t")).collect():
        text = row.text or ""
        assert row.t.counts == [len(plain.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)], text


def test_packing_keeps_every_token_once_without_gaps(spark, tokenizer):
    texts = [*ODD, *sentences(7, 300, 60)]
    plain = Tokenizer.from_file(tokenizer)
    pieces = packing.pack(corpus(spark, texts).repartition(5), tokenizer, length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for i, text in enumerate(texts):
        wanted = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        got = [p for p in sorted(by_doc[i], key=lambda p: p.start)]
        if i:  # the first document comes twice
            assert np.frombuffer(b"".join(p.ids for p in got), "<u4").tolist() == wanted and {p.doc_tokens for p in got} == {len(wanted)}
    fill = {k: sum(p.length for p in v) for k, v in by_sequence.items()}
    assert all(sum(p.length for p in v if p.offset < q.offset) == q.offset for v in by_sequence.values() for q in v)
    assert sorted(fill) == list(range(len(fill))) and sorted(fill.values())[1:] == [256] * (len(fill) - 1)


def shares(spark, tokenizer, sizes: dict[str | None, int]) -> dict[str | None, np.ndarray]:
    """Share of each source in every tenth of the packed tokens; documents are one word of ten tokens or so."""
    texts = [(i, source, "qzx " * 9) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(texts, "n int, source string, text string").withColumn("doc_id", F.coalesce("source", F.lit("none")))
    pieces = packing.pack(docs.repartition(6), tokenizer).select("doc_id", "length", (F.col("sequence_id") * packing.LENGTH + F.col("offset")).alias("place")).toPandas()
    end = (pieces["place"] + pieces["length"]).max()
    assert pieces["length"].sum() == end
    tenth = (pieces["place"] * 10 // end).astype(int)
    table = pieces.pivot_table(index="doc_id", columns=tenth, values="length", aggfunc="sum", fill_value=0)
    return {name: (row / table.sum()).to_numpy() for name, row in table.iterrows()}


def test_each_window_follows_the_shares_of_the_sources(spark, tokenizer):
    got = shares(spark, tokenizer, {"a": 6000, "b": 3000, None: 900, "d": 100})
    for name, share in {"a": 0.6, "b": 0.3, "none": 0.09, "d": 0.01}.items():
        assert np.allclose(got[name], share, atol=0.03)


def test_each_of_many_sources_is_spread_over_all_windows(spark, tokenizer):
    got = shares(spark, tokenizer, {f"s{i}": 60 for i in range(400)})
    assert len(got) == 400 and all(np.allclose(x, 1 / 400, atol=0.002) for x in got.values())


def test_an_empty_table_packs_to_nothing(spark, tokenizer):
    assert packing.pack(corpus(spark, [None]).limit(0), tokenizer).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def certain(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_certain_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers are made up.
    texts = [*ODD, "a@b.c%d@e.f x@y 😀é@b.co a.b@c-d.e.f.", "+1 (617) 555-7013, 1.2.3.4.5.6.7.8 0001.255.3.4 256.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1112 41", "1" * 9000 + "a" * 9000]
    docs = corpus(spark, texts)
    found = personal_data.with_personal_data(docs, "false").withColumn("redacted", personal_data.redacted("text", "all_spans"))
    assert set(docs.columns) < set(found.columns)
    for row in found.collect():
        wanted = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, row.text or "") if certain(k, m.group())]
        assert [tuple(s) for s in row.certain_spans] == wanted == [tuple(s) for s in row.all_spans]
        assert (row.redacted == row.text) == (not wanted) or row.text is None


def test_trees_find_phone_numbers_without_their_plus(spark):
    # Made-up phone numbers, and part numbers that look different.
    phone = [f"words {'call ' if i % 2 else ''}+1 ({200 + i}) 555-{1000 + i} and text {i}" for i in range(300)]
    parts = [f"part={'9' * (i % 9)}{i:09d}77 in store {i}" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in phone + parts], "text string")
    accept = personal_data.fit_spans(docs)
    more = spark.createDataFrame([("words (617) 555-7013 and text",), ("part=900000012377 in store",)], "text string")
    got = [[tuple(s) for s in r.all_spans] for r in personal_data.with_personal_data(more, accept).collect()]
    assert got == [[("phone", 6, 20)], []]


def test_rare_personal_data_is_learned_from_all_documents(spark):
    # Made-up phone and part numbers, in few of many documents.
    rare = [f"words call +1 ({200 + i}) 555-{1000 + i} and text {i}" for i in range(150)] + [f"part={'9' * (i % 9)}{i:09d}77 in store {i}" for i in range(150)]
    docs = spark.createDataFrame([(t,) for t in rare], "text string").union(spark.range(30_000).select(F.concat(F.lit("plain words "), "id")))
    accept = personal_data.fit_spans(docs, sample_docs=100)
    more = spark.createDataFrame([("words call 1 (617) 555-7013 and text",), ("part=900000012377 in store",)], "text string")
    assert [[s.kind for s in r.all_spans] for r in personal_data.with_personal_data(more, accept).collect()] == [["phone"], []]


def test_conversations_read_back_whatever_their_texts_hold(spark):
    # Texts made up to look like marks of the template.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<|", "<\\|", "<\\\\|", "<\\", "<<|im_sep|>", "", None, "é\n\n", "$1\\1"]
    rows = [(1, i, ["user", "assistant", "assistant", "odd\nrole", None][i % 5], t, "x") for i, t in enumerate(texts)] + [(2, None, None, None, "x"), (None, 1, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, t string")
    done = chat.format_conversations(turns)
    got = {r.conv_id: r for r in done.select("conv_id", "formatted", "loss_spans", chat.read_turns("formatted").alias("turns"), chat.learned_text("formatted", "loss_spans").alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t, _ in rows[:-2]]
    assert got[1].learned == "".join(t or "" for _, _, r, t, _ in rows[:-2] if r == "assistant")
    assert [tuple(t) for t in got[2].turns] == [("", "")] and len(got) == 3
    assert got[1].formatted.count(chat.BETWEEN) == 2  # two pairs of assistant turns


def test_toxicity_learns_insults_and_not_the_groups_they_hit(spark):
    # Invented sentences; the insult is a made-up word, and the group is named in most toxic rows.
    toxic = [f"{s} you women are blorks" if i % 3 else f"{s} what blorks" for i, s in enumerate(sentences(8, 90, 12))]
    clean = [f"{s} women {s[:9]}" if i % 9 == 0 else s for i, s in enumerate(sentences(8, 400, 12))]
    docs = corpus(spark, toxic + clean)
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(490)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    asked = spark.createDataFrame([("you blorks",), ("women came by",), ("people came by",), ("",), (None,)], "text string")
    fair, plain = ([r.s for r in asked.select(toxicity.fit_toxicity(docs, labels, swap_penalty=p).score("text").alias("s")).collect()] for p in (1000.0, 0.0))
    assert fair[0] > 0.5 > max(fair[1:]) and fair[3] == fair[4]
    assert abs(fair[1] - fair[2]) < abs(plain[1] - plain[2]) / 2
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")).bias < -100


def test_a_repeated_label_or_document_counts_once_in_the_toxicity_fit(spark):
    # "blorks" stands for an insult.
    texts = [f"{s} blorks" if i % 3 == 0 else s for i, s in enumerate(sentences(10, 120, 12))]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id int, toxic int")
    many = once.union(spark.createDataFrame([(3, texts[3])] * 500, once.schema))
    repeated = labels.union(spark.createDataFrame([(3, 1), (3, 0)] * 300, labels.schema))
    a, b = toxicity.fit_toxicity(once, labels, sample_rows=100), toxicity.fit_toxicity(many, repeated, sample_rows=100)
    assert np.array_equal(a.words, b.words) and np.allclose(a.weights, b.weights)


def test_language_of_held_out_texts(spark):
    english, german = "the house and the garden were there with this thing of that", "das haus und der garten waren dort mit dieser sache von jenem"
    made = lambda text, i: " ".join(text.split()[(i * k) % 12] for k in range(1, 9))
    rows = [(i, made(german if i % 2 else english, i), "de" if i % 2 else "en") for i in range(1, 200)] + [(500, None, "en"), (501, "text", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([("The garden there",), ("Der Garten dort",), (None,), ("12 !",), ("",)], "text string")
    got = [r.p for r in asked.select(model.predict("text").alias("p")).collect()]
    assert [p.lang for p in got] == ["en", "de", "und", "und", "und"] and all(0 <= p.score <= 1 for p in got)


def test_a_small_sample_of_each_language_is_enough_to_fit(spark):
    words_of = {k: s.split() for k, s in zip("abc", sentences(13, 3, 12), strict=True)}
    rows = [(i, " ".join(words_of[k][(i * j) % 11] for j in range(1, 9)), k) for i in range(3000) for k in ("a" if i % 10 else "b" if i % 20 else "c")]
    rows += [(1, "copied text", "a")] * 2000
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample_rows=50)
    asked = spark.createDataFrame([(k, " ".join(own[:11])) for k, own in words_of.items()], "lang string, text string")
    assert asked.where(model.predict("text")["lang"] == F.col("lang")).count() == 3


def test_more_languages_than_bits_of_a_word(spark):
    # Invented languages, each with a few words of its own.
    words_of = [s.split() for s in sentences(9, 150, 12)]
    rows = [(100 * k + i, " ".join(own[(i * j) % 11] for j in range(1, 9)), f"l{k:03d}") for k, own in enumerate(words_of) for i in range(1, 11)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(f"l{k:03d}", " ".join(own[:11])) for k, own in enumerate(words_of)], "lang string, text string")
    assert len(model.languages) == 150 and asked.where(model.predict("text")["lang"] == F.col("lang")).count() == 150


def test_empty_tables_give_empty_results(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = language.fit_languages(none)
    results = [decontamination.find_passages(none, items), simhash.near_duplicates(none), packing.pack(none, tokenizer), none.select(model.predict("text")), none.select(token_counts.count_tokens("text", tokenizer)),
               personal_data.with_personal_data(none, personal_data.fit_spans(none)), none.select(toxicity.fit_toxicity(none, labels).score("text")),
               chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.find_passages(corpus(spark, ODD), items).agg(F.sum("n_hit")).first()[0] == 0
