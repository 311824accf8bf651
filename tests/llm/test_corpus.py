"""The corpus operators against brute force and exact round trips, on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsgraph.llm import (decontamination, exact_dedup, language, mixing, ngram_join, passages, scoring, sharding,
                          shingles, token_files, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near and exact copies, a NULL, an empty, a blank, a short and a very long one."""
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(5, 120)) for _ in range(60)]
    for i in range(40):
        copy = texts[i % 12].split()
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one two", "ONE  two", words(rng, 30_000, 9000), texts[0], texts[0], "x" * 300_000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r.doc_id: set(shingles.shingle_set(r.text).tolist()) for r in docs.collect()}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 20


def test_groups_open_for_a_size_between_their_least_and_greatest(spark):
    # 12 of 16 shingles can be shared by sets of 13 and 15, but not of 13 and 14, or 13 and 16, with one in both heads
    heads = spark.createDataFrame([(i, 5) for i in (1, 2, 3, 9)], "id long, token long")
    sizes = spark.createDataFrame([(1, 14), (2, 15), (3, 16), (9, 13)], "id long, size long")
    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "key long, root long")
    assert [tuple(r) for r in ngram_join._opened(heads, sizes, roots).collect()] == [(9, 2)]


def test_shingles_are_word_windows():
    assert len(shingles.shingle_set("a b c d e f")) == 2 and len(shingles.shingle_set("a b")) == 1
    assert np.array_equal(shingles.shingle_set("A  b\nc d É"), shingles.shingle_set("a b c d É"))
    assert not np.array_equal(shingles.shingle_set("a b c d É"), shingles.shingle_set("a b c d é"))


def test_pipeline_keeps_one_row_of_each_group(spark):
    rng = random.Random(8)
    text, other, third = (words(rng, 60, 10**6) for _ in range(3))
    rows = [(1, text), (1, text), (None, text), (2, f"{text} more"), (2, other), (None, third), (None, third), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, text), (2, other), (None, third), (3, None), (3, None)], key=str)


def test_exact_duplicates(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(__import__("re").sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    twice = docs.where("doc_id = 3").union(docs.where("doc_id = 3"))
    assert sorted(r.kept for r in exact_dedup.exact_duplicates(twice).collect()) == [False, True]


def test_shards_are_even_gapless_and_keep_groups(docs):
    lean = docs.where("length(text) < 2000 OR text IS NULL")
    got = sharding.assign_shards(lean, 4, F.octet_length("text") + 8, F.col("text")).collect()
    assert len(got) == lean.count()
    sizes = [sum(len(r.text or "") + 8 for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 2000
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(4))


def test_mix_meets_targets(docs):
    sized = docs.select("doc_id", "source", F.lit(10).cast("long").alias("size"))
    got = mixing.schedule(sized, "size").collect()
    taken = {}
    for r in got:
        taken.setdefault(r.source, [r.target, 0])[1] += r.copies * r.size
        assert 0 <= r.copies <= 2
    assert list(sorted(taken, key=lambda s: (s is None, s))) == ["s0", "s1", "s2", None]
    assert all(0 <= target - n < 10 for target, n in taken.values())
    assert abs(sum(t for t, _ in taken.values()) - 1.5 * 10 * len(got)) < 1e-6
    stream = mixing.mix(mixing.schedule(sized, "size")).select("finish").collect()
    assert [r.finish for r in stream] == sorted(r.finish for r in stream) and len(stream) == sum(r.copies for r in got)


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rng = token_files.WordTokenizer(path, remembered=50), np.random.default_rng(2)
    parts = ["a", "B", "\u00e9", "e\u0301", "\u0301", " ", "\n", "\u00a0", "\u3000", "\0", "\x1c", "\x85", "\u03a3", "\u0130",
             "\u00df", "'s", "'S", "'ll", "1", "23", "!", "?!", "\u4e2d\u6587", "\U0001f600", "\u200d", "<|endoftext|>", "<|"]
    for size in rng.integers(0, 15, 3000):
        text = "".join(rng.choice(parts, size))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(whole, "<u4").tobytes(), repr(text)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, f"{tmp_path}/ids", path, 2)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_tokens(spark, f"{tmp_path}/ids").collect()}
    plain, start = Tokenizer.from_file(path), 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert got[r.doc_id] == (start, ids)
        start += len(ids) // 4
    some = token_files.read_tokens(spark, f"{tmp_path}/ids", [4, 100]).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in some} == {i: got[i] for i in (4, 100)}


def test_language_of_unseen_texts(spark):
    # Made-up languages: each has syllables of its own.
    rng = random.Random(1)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(text(parts), lang) for _ in range(60) for lang, parts in (("a", ["ka", "to", "mi"]), ("b", ["sch", "ung", "er"]))]
    model = language.train(spark.createDataFrame([*rows, (None, "a"), ("123", "b"), (text(["zz"]), None)], "text string, lang string"))
    tests = spark.createDataFrame([(text(["ka", "to", "mi"]),), (text(["sch", "ung", "er"]),), (None,), ("12 ?!",)], "text string")
    got = [(r.lang_pred, r.rejected) for r in language.identify(tests, model).collect()]
    assert got == [("a", False), ("b", False), ("und", True), ("und", True)]
    assert language.train(tests.withColumn("lang", F.lit(None).cast("string"))).predict("abc") == ("und", 0.0, True)
    assert language.train(spark.createDataFrame([("12 ?!", "a"), ("", "b")], "text string, lang string")).languages == []


def test_wrong_language_labels_cost_no_clear_texts():
    # Made-up languages that share some syllables; 3% of the labels are wrong on purpose.
    rng = random.Random(2)
    parts = [["ka", "to", "mi", "la"], ["sch", "ung", "er", "la"]]
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(5, 40)))
    truth = np.arange(2000) % 2
    counts = np.array([language.subword_counts(text(lang)) for lang in truth])
    labels = np.where(np.arange(2000) % 100 < 97, truth, 1 - truth)
    model = language.fit((counts / counts.sum(1, keepdims=True)).astype(np.float32), labels, ["a", "b"])
    got = [model.predict(text(lang)) for lang in truth[:400]]
    assert sum(not rejected for *_, rejected in got) >= 380
    assert [name for name, *_ in got] == [model.languages[lang] for lang in truth[:400]]


def test_scores_follow_the_counts(docs):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    seen = [w for i, ws in rows.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws]
    counts = {w: seen.count(w) for w in set(seen[:2000])}
    got = {r.doc_id: r for r in scoring.score(docs, held).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(ws) for i, ws in rows.items()}
    assert all(r.train_tokens == len(seen) and r.score < 0 for r in got.values())
    one, kinds = got[103], len(set(seen))
    want = sum(np.log10((counts.get(w, seen.count(w)) + 0.5) / (len(seen) + 0.5 * (kinds + 1))) for w in rows[103])
    assert abs(one.base_score - want) < 1e-9


def test_scores_depend_on_the_order_of_words(spark):
    # Made-up texts in which each word calls for the next; the last two have the same words.
    rng = random.Random(8)
    chain = [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(w for _ in range(n) for at in [rng.randrange(36)] for w in chain[at:at + 5])
    told = text(20)
    mixed = " ".join(rng.sample(told.split(), 100))
    rows = [*((i, text(20)) for i in range(300)), (1000, told), (1001, mixed), (1002, None), (1003, "unheard-of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") >= 1000).collect()}
    assert abs(got[1000].base_score - got[1001].base_score) < 1e-9
    assert got[1000].score > 0.6 * got[1000].base_score and got[1000].score > got[1001].score + 50
    assert (got[1002].n_tokens, got[1002].n_known) == (1, 1) and (got[1003].n_tokens, got[1003].n_known) == (2, 1)
    assert got[1003].score < got[1002].score < 0


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.net/en/1?x", "https://example.net/de#a", "x://notnet/", "http://net", None, "no scheme",
            *(f"http://bad{i}.net/casino" for i in range(20)), *(f"http://ok{i}.example.net/en/news" for i in range(20)),
            "http://new.org/casino"]
    got = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [(r.host, r.path, r.rule) for r in got[:6]] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"), ("notnet", "/", None),
        ("net", "", None), ("", "", None), ("", "", None)]
    assert got[-1].verdict == "block" and {r.verdict for r in got[26:46]} == {"allow"}


def test_leaks_with_other_numbers_are_found(spark):
    # Made-up questions, one with its numbers changed, one with an inconsistent change.
    item = "A train leaves the old station with 12 wagons and returns after 40 km with 12 wagons more"
    items = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    rows = [(1, f"before it. {item} and after"), (2, item.replace("12", "15").replace("40", "55")),
            (3, "A train is late and nobody knows why it is late again today"), (4, None), (5, "")]
    found = decontamination.matches(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(1, 7, False), (2, 7, True)]


def test_leaks_with_added_words_and_long_quotes_are_found(spark):
    # Made-up items: one copied with two words added, one of 200 words quoted in part.
    rng = random.Random(6)
    item, long = (["".join(rng.choices("aeioklmnrst", k=9)) for _ in range(n)] for n in (38, 200))
    added = [*item[:12], "really", *item[12:25], "very", *item[25:]]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id long, text string")
    rows = [(1, " ".join(added)), (2, "before it " + " ".join(long[60:115])), (3, " ".join(long[:20])), (4, " ".join(item[:12]))]
    found = decontamination.matches(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2)]


def test_leaks_of_items_with_few_plain_words_are_found(spark):
    # Made-up questions that are mostly numbers and names.
    items = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "Who wrote Hamlet?"),
                                   (3, "Add 3 5 7 9 11 13 15 17 19 now")], "item_id long, text string")
    rows = [(1, "Asked: what is 17 times 23? Nobody knew."), (2, "What is 18 times 23?"), (3, "Tell me who wrote Hamlet."),
            (4, "Who wrote Macbeth?"), (5, "Add 3 5 7 9 11 13 15 17 19 now"), (6, "Add 2 4 6 8 10 12 14 16 18 now")]
    found = decontamination.matches(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(1, 1, False), (3, 2, False), (5, 3, False)]


def test_repeated_passages_keep_the_first(spark):
    rng = random.Random(3)
    passage = " ".join(f"Sentence {words(rng, 9, 10**6)}." for _ in range(8))
    rows = [(1, f"Alone {words(rng, 20, 10**6)} {passage} end"), (2, f"Other {words(rng, 30, 10**6)} {passage} tail"),
            (3, f"Clean {words(rng, 60, 10**6)}"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = passages.repeated_passages(docs)
    span, = found.collect()
    assert (span.doc_id, span.first_doc_id) == (2, 1) and rows[1][1][span.start:span.stop].strip() == passage
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert passage not in left[2] and [left[i] for i in (1, 3, 4, 5)] == [rows[i - 1][1] for i in (1, 3, 4, 5)]


def test_repeated_passages_inside_sentences_and_lines(spark):
    # Made-up texts: the shared words begin and end inside sentences, or stand in scripts without spaces.
    rng = random.Random(4)
    shared = f"{words(rng, 15, 10**6)}. Whole {words(rng, 20, 10**6)}. Then {words(rng, 15, 10**6)}"
    signs = "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(60))
    other = lambda: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(30))
    rows = [(1, f"One begins {shared} and goes on"), (2, f"Two has other words {shared} before it ends"),
            (3, other() + signs + other()), (4, other() + signs + other()), (5, "ha " * 100), (6, words(rng, 90, 10**6))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    got = {r.doc_id: (rows[r.doc_id - 1][1][r.start:r.stop].strip(), r.words, r.first_doc_id) for r in found}
    assert len(found) == 3 and got == {2: (shared, 52, 1), 4: (signs, 60, 3), 5: (("ha " * 60).strip(), 60, 5)}


def test_repeated_passages_equal_all_windows(docs):
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.select("doc_id", "text", F.monotonically_increasing_id().alias("n")).orderBy("n").collect()]
    seen, want = {}, {}
    for i, ws in rows:
        covered = set()
        for at in range(len(ws) - 39):
            first = seen.setdefault(tuple(ws[at:at + 40]), (i, at))
            if first[0] != i or at >= first[1] + 40:
                covered.update(range(at, at + 40))
        if covered:
            want[i] = len(covered)
    got = {}
    for r in passages.repeated_passages(docs).collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + r.words
    assert got == want and len(want) > 10


@pytest.mark.parametrize("find, left", [(passages.repeated_passages, "repeated-passages"), (ngram_join.near_duplicates, "near-duplicates")])
def test_only_the_result_stays_on_disk(spark, docs, tmp_path, monkeypatch, find, left):
    monkeypatch.setattr("opsgraph.session.shared_dir", lambda spark: str(tmp_path))
    assert find(docs).count() > 0
    folders = [p for p in (tmp_path / "opsgraph").iterdir() if any(p.glob("*.parquet"))]
    assert [p.name.rsplit("-", 1)[0] for p in folders if not spark.read.parquet(str(p)).isEmpty()] == [left]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(none, f"{tmp_path}/none", path, 2)
    for result in (ngram_join.near_duplicates(none), exact_dedup.exact_duplicates(none), passages.repeated_passages(none),
                   sharding.assign_shards(none, 3, F.length("text"), F.col("text")), scoring.score(none, F.lit(False)),
                   mixing.schedule(none.select("source", F.lit(1).alias("size")), "size"),
                   token_files.read_tokens(spark, f"{tmp_path}/none"),
                   decontamination.decontaminate(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0
