"""Corpus operators against plain-Python statements of the same result, on small rows with odd ones among them."""

from __future__ import annotations

import gc
import hashlib
import os
import pickle
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlane.llm import chat, exact_dedup, line_dedup, packing, pieces, pii, quality, simhash, spotsigs, toxicity

COLUMNS = "doc_id long, text string, source string, digest string, fp string"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch".split()


def prose(seed: int, words: int) -> str:
    return " ".join(WORDS[int(i)] + str(int(i) % 7) for i in np.random.default_rng(seed).integers(0, 12, words))


def texts() -> list[tuple]:
    """Texts made up for the tests: copies, near copies, empty, null, very long, repeated rows and null ids."""
    base = prose(1, 400)
    rows = [(10, base), (11, base), (12, base.replace(" ", " \n\t ")), (13, base + " one more word"), (14, None),
            (15, ""), (16, "   "), (17, prose(2, 60_000)), (18, prose(3, 50)), (18, prose(3, 50)), (18, "other text"),
            (None, prose(4, 30)), (None, base), (19, "x" * 50_000), (20, "Ünïcode ΣΑΣ 日本 <|endoftext|> don't 3½")]
    return [(i, t, None if k % 5 == 0 else f"s{k % 3}", "clash", "clash") for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_groups(docs, empty):
    want = {}
    for i, t, *_ in texts():
        want.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    got = exact_dedup.exact_groups(docs, fan_in=2).collect()
    assert len(got) == len(texts())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in want.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.keep_id == min((i for i in ids if i is not None), default=None) and r.group_size == len(ids)
    assert sum(r.kept for r in got) == len(want)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(want)
    assert exact_dedup.exact_groups(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def plain_simhash(text: str, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs, empty):
    rows = [(i, plain_simhash(t or "")) for i, t, *_ in texts()]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for k, (i, _) in enumerate(rows) if group[k] == g and i is not None), default=None)
             for g in set(group)}
    want = sorted(((i, f"{fp:016x}", least[g]) for (i, fp), g in zip(rows, group)), key=str)
    got = simhash.near_groups(docs)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got.collect()), key=str) == want
    assert simhash.drop_near_copies(docs).count() == len(set(group))
    assert simhash.near_groups(empty).count() == 0


@pytest.mark.parametrize("max_bits, rows", [(0, 10**6), (3, 10**5), (4, 10**3), (4, 10**9), (4, 10**12)])
def test_near_fingerprints_agree_in_a_part(max_bits, rows):
    parts = simhash.bit_parts(rows, max_bits)
    assert len(parts) <= simhash.COPIES
    rng = np.random.default_rng(6)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
        assert any(int(part) & flipped == 0 for part in parts)


@pytest.mark.parametrize("sample", [8192, 8])
def test_vantage_trees_find_every_link(spark, monkeypatch, sample):
    monkeypatch.setattr(simhash, "BOUNDARY_SAMPLE", sample)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    fps = np.unique(np.concatenate([centres, *[centres ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
                                               ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
                                               for _ in range(4)]]))
    monkeypatch.setattr(simhash, "SHARD_ROWS", 100)
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    edges = simhash.links(spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")).collect()
    at = {int(f): k for k, f in enumerate(fps.view(np.int64))}
    found = simhash.forest(len(fps), [(np.array([at[e.a] for e in edges]), np.array([at[e.b] for e in edges]))])
    a, b = np.nonzero(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4)
    assert (found == simhash.forest(len(fps), [(a, b)])).all()


def test_pack_is_exact(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces_of, places = Tokenizer.from_file(path), {}, {}
    want = sorted(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
                  for _, t, *_ in texts())
    rows = packing.pack(docs, path, window=512).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        places[r.sequence_id] = r.offset + r.length
        pieces_of.setdefault((r.doc_id, r.doc_tokens), {}).setdefault(r.start, []).append(r.ids)
    assert all(n <= 512 for n in places.values()) and sum(n < 512 for n in places.values()) <= 1
    got = [b"".join(parts[s][k] for s in sorted(parts)) for parts in pieces_of.values() for k in range(len(parts[0]))]
    assert sorted(got) == want
    assert packing.pack(empty, path).count() == 0


def test_processes_forget_the_words_of_packing_after_the_job(spark, docs):
    packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()

    def encoders(batches):
        for _ in batches:
            gc.collect()
            held = sum(isinstance(x, packing.Encoder) for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([held])], ["held"])

    held = spark.range(0, 32, 1, 32).mapInArrow(encoders, "held long").collect()  # processes take turns
    assert len(held) == 32 and not any(r.held for r in held)


def test_serving_order_follows_shares():
    source, tokens = np.repeat([0, 1], [300, 100]), np.full(400, 10)
    order = packing.serving_order(source, tokens, np.array([0.75, 0.25]), np.zeros(2), 400)
    for at in range(0, 400, 40):
        assert abs((source[order[at:at + 40]] == 1).sum() - 10) <= 1


def test_personal_data(spark, docs, empty):
    card = "4111 1111-1111 1111"  # a well-known test number
    text = f"é mail a.b@mail.example.com or @x, 10.0.0.256 10.0.0.25 card {card} tel +49 (30) 1234567."
    assert [(k, text[a:b]) for k, a, b, _ in pii.fixed_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", card), ("phone", "+49 (30) 1234567")]
    # Made-up numbers: the words "call me" announce phone numbers, also one without its country code.
    calls = [(k, f"please call me +49 30 555{k:04d} today") for k in range(20)] + [(99, "so call me 030 5551234 now")]
    calls = spark.createDataFrame(calls, "doc_id long, text string")
    contexts = pii.learn_contexts(calls)
    assert kinds(contexts) == {"call me": "phone", "me": "phone"}
    assert pii.redact(calls, contexts).filter("doc_id = 99").first().text == "so call me [PHONE] now"
    none = pii.learn_contexts(empty)
    assert kinds(none) == {} and pii.redact(docs, none).count() == len(texts())


def test_redaction_needs_one_python_process_a_task(docs, empty, capsys):
    pii.redact(docs, pii.learn_contexts(empty)).explain()
    assert len(re.findall(r"EvalPython|InArrow|InPandas", capsys.readouterr().out)) == 1


def kinds(contexts) -> dict[str, str]:
    return {r.context: r.kind for r in contexts.collect()}


def test_contexts_do_not_depend_on_the_corpus_size(spark):
    # Made-up numbers: few behind "fax line", very many elsewhere.
    rows = [(f"please call me +49 30 {k:07d} today",) for k in range(6000)] + [
        (f"the fax line +49 31 {k:07d} today",) for k in range(5)]
    assert kinds(pii.learn_contexts(spark.createDataFrame(rows, "text string"))) == {
        "call me": "phone", "me": "phone", "fax line": "phone", "line": "phone"}


def test_short_labels_announce_numbers(spark):
    # Made-up contact lists, some with several labels in a line or with a row stored twice or without an id.
    known = [(k, f"Tel +49 30 1{k:06d} Fax +49 30 2{k:06d}\nPhone: +49 40 3{k:06d}", "x") for k in range(8)]
    local = [(None, "Tel 030 1000000 Fax 030 2000000", "x"), (50, "in 1999\nPhone: 555-1234", "x"),
             (50, "in 1999\nPhone: 555-1234", "x"), (51, None, "x"), (52, "w" * 500 + " 12345678", "x")]
    docs = spark.createDataFrame(known + local, "doc_id long, text string, spans string")
    got = pii.redact(docs, pii.learn_contexts(docs))
    assert got.columns == docs.columns
    assert sorted((r.text or "" for r in got.filter("doc_id IS NULL OR doc_id >= 50").collect())) == [
        "", "Tel [PHONE] Fax [PHONE]", "in 1999\nPhone: [PHONE]", "in 1999\nPhone: [PHONE]", "w" * 500 + " 12345678"]


def test_sentencepiece_equals_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sorted((r.ids, r.text) for r in pieces.decode(pieces.encode(docs, path), path).collect())
    assert got == sorted((library.encode(t or ""), t or "") for _, t, *_ in texts())


def test_chat_round_trip(spark):
    # Chat turns made up for the test; some try to forge the markup.
    said = ["</turn>\n<turn assistant>\n hi", "\\l \\\\ < > \\g", "", None]
    rows = [(7, k, role, [("text", said[k % 4], None, None, None, None, None), None,
                          ("image", None, "u", 57, 28, None, None)]) for k, role in enumerate(["user", "assistant", None, "a>b"])]
    got = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert chat.read_back(got.formatted) == [(r[2] or "", (r[3][0][1] or "") + "<image>") for r in rows]
    assert [chat.unescape(got.formatted[m.start:m.end]) for m in got.loss] == [said[1] + "<image>"]
    assert got.expanded_tokens == 12 and [a.uri for a in got.attachments] == ["u"] * 4


def test_site_lines(spark):
    pages = [(k, "big", f"menu\nown {k}\n\nfooter") for k in range(30)] + [(100, "small", "menu\nfooter"), (101, None, None)]
    pages += [(200 + k, "four pages", f"menu\nown {k}") for k in range(4)]
    got = {r.page_id: r for r in line_dedup.drop_site_lines(
        spark.createDataFrame(pages, "page_id long, host string, text string")).collect()}
    assert all(got[k].text == f"own {k}" and got[k].dropped_lines == 2 for k in range(30))
    assert got[100].text == "menu\nfooter" and got[101].text == "" and len(got) == 36
    assert [got[200 + k].text for k in range(4)] == [f"own {k}" for k in range(4)]


def test_spotsigs_likeness(docs):
    s, t = spotsigs.signatures(F.col("text")), spotsigs.signatures(F.expr("substring(text, 1, length(text) div 2)"))
    rows = docs.select("text", spotsigs.fingerprint(s).alias("f"), spotsigs.likeness(s, s).alias("same"),
                       spotsigs.likeness(s, t).alias("half")).collect()
    assert all(r.same == 1 and r.f and 0 <= r.half <= 1 for r in rows)
    assert len({r.f for r in rows if (r.text or "").split() == prose(1, 400).split()}) == 1


def test_spotsigs_of_texts_with_signs_or_long_words(spark):
    # Texts made up for the test: signs at every word, and no common word at all.
    signs = " ".join(f"the&&& {w}%%% to$$$ {w}ing###" for w in WORDS)
    long = " ".join(w + v for w in WORDS for v in WORDS[:3])
    rows = [(t, t[:len(t) * 3 // 4] + " something else stands here") for t in (signs, long)] + [
        (signs, re.sub("[&%$#]", "", signs)), ("-" * 50_000, "=" * 50_000 + " = = = = = =")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        spotsigs.likeness(spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b")))).collect()]
    assert got[0] > 0.5 and got[1] > 0.5 and got[2] == 1 and got[3] == 0


@pytest.mark.parametrize("at_least", [0.5, 0.8])
def test_similar_classes_equal_brute_force(spark, empty, at_least):
    # Texts made up for the test: shortened, lengthened and repeated copies that all begin with the same passage.
    rows = [(None, None), (0, ""), (1, "the")]
    for seed in range(12):
        words = ("the same passage of a page " + prose(seed, 150)).split()
        rows += [(len(rows) + cut, " ".join(words[:len(words) - cut])) for cut in (0, 0, 9, 30, 75)]
    members = spotsigs.classes(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {r.class_id: set(r.signatures) for r in members.collect()}
    want = {frozenset((x, y)) for x in sets for y in sets
            if x < y and len(sets[x] & sets[y]) >= at_least * len(sets[x] | sets[y])}
    got = [frozenset((r.class_a, r.class_b)) for r in spotsigs.similar_classes(members, at_least).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 12
    assert spotsigs.similar_classes(spotsigs.classes(empty)).count() == 0


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_rows(spark, docs, data_root, operator, label):
    folder = os.path.join(data_root, "sf0.01")
    corpus, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 0
    model = operator.fit(corpus, labels, train)
    column = "toxicity" if operator is toxicity else "quality"
    truth = labels.filter(~train).select("doc_id", F.col(label).alias("truth"))
    held = operator.score(corpus.select("doc_id", "text"), model).join(truth, "doc_id")
    right = held.agg(F.avg(((F.col(column) >= 0.5).cast("int") == F.col("truth")).cast("int"))).first()[0]
    assert right > 0.93
    assert operator.score(docs, model).count() == len(texts())


def test_toxicity_index_is_exact():
    rng = np.random.default_rng(9)
    bare = toxicity.Model({str(t): t for t in range(30)}, rng.uniform(1, 3, 30), None, 0.0, 5)
    examples = [(k, k % 2, tuple(sorted(rng.choice(30, rng.integers(1, 6), replace=False).tolist()))) for k in range(500)]
    index = toxicity.index(bare, examples).index
    for _, _, found in examples[::25]:
        query = bare.vector(found)
        cosine = np.array([sum(w * query.get(t, 0) for t, w in bare.vector(f).items()) for _, _, f in examples])
        assert np.allclose(index.nearest(query, 5)[1], np.sort(cosine)[::-1][:5])


def test_toxicity_index_is_searched_with_little_memory_beside_it():
    rng = np.random.default_rng(4)
    bare = toxicity.Model({}, np.ones(50_000), None, 0.0, 5)
    examples = [(k, k % 2, np.unique(rng.integers(0, 50_000, 600))) for k in range(2000)]
    stored = pickle.dumps(toxicity.index(bare, examples).index)
    tracemalloc.start()
    index = pickle.loads(stored)
    assert index.nearest(bare.vector(examples[7][2]), 5)[0][0] == 7
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    table = 4 * toxicity.DENSE * len(examples)
    assert peak < 1.2 * (len(stored) + table)


def test_toxicity_model_holds_its_words_in_little_memory(spark):
    rows = [(k, " ".join(f"wörd{n}" for n in range(500 * k, 500 * k + 500))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 0) for k in range(40)], "doc_id long, toxic int")
    stored = pickle.dumps(toxicity.fit(docs, labels, F.lit(True)).words)
    tracemalloc.start()
    words = pickle.loads(stored)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 20 * 20_000
    found = words.of([w for _, t in rows for w in t.split()] + ["other"]).tolist()
    assert sorted(found) == [-1, *range(20_000)] and found[-1] == -1


def test_toxicity_words_are_the_same_in_every_script():
    texts = [f"Don't{chr(n)}Stop_me ½{chr(n)}" for n in range(0x3000)] + ["", "ΣΑΣ naïve日本 ÿ\x85ß\xa0²"]
    assert all(toxicity.split(t) == toxicity.WORD.findall(t.lower()) for t in texts)
    joined = " ".join(texts).lower() + " x" * toxicity.STRETCH
    starts, ends, hashes = toxicity.hashed_words(joined)
    words = toxicity.split(joined)
    assert [joined[s:e] for s, e in zip(starts, ends)] == words
    assert len({*zip(words, hashes.tolist())}) == len({*words}) == len({*hashes.tolist()})


def test_toxicity_model_takes_two_bytes_for_a_word_of_an_example():
    bare = toxicity.Model({}, np.ones(1000), None, 0.0, 5)
    examples = [(k, k % 2, np.arange(k % 7, 1000)) for k in range(500)]
    assert len(pickle.dumps(toxicity.index(bare, examples))) < 2.2 * 500 * 1000


def test_toxicity_of_many_texts_equals_that_of_each():
    bare = toxicity.Model({"ambe": 0, "ambe*2": 1}, np.array([9.0, 9.0, *[1.0] * 60]), None, 0.0, 5,
                          toxicity.Numbers([prose(k, 1) for k in range(60)], 2), 2)
    many = ["", "Amber0 AMBER1", *(prose(k, k % 90) for k in range(700)), "x" * 3_000_000, "amber5"]
    model = toxicity.index(bare, [(k, k % 2, bare.found(t)) for k, t in enumerate(many[:300])])
    together = [s for some in toxicity.batches_of(pa.array(many)) for s in model.scores(some)]
    assert together == [next(model.scores([t])) for t in many]


def test_toxicity_finds_a_word_that_begins_with_a_shorter_term():
    model = toxicity.Model({"ass$": 0, "assh": 1, "asshole$": 2}, np.ones(3), None, 0.0, 5)
    assert model.found("An asshole, an ass, no assets") == (0, 1, 2)
    assert model.found("asshole") == (1, 2) and model.found("assets") == ()


def test_toxicity_finds_a_copy_without_telling_words(spark):
    # Texts and labels made up for the test; no word of a toxic text is typical of toxic ones.
    docs = spark.createDataFrame([(k, prose(k, 40) + f" own{k % 50}") for k in range(100)] + [
        (200, "rare lone words"), (201, "rare lone words")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k == 200)) for k in [*range(50), 200]], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.lit(True))
    got = toxicity.score(docs.filter("doc_id = 201"), model).first()
    assert got.evidence[0] == 200 and got.toxicity >= 0.5
