"""Corpus operators on small made-up rows, against plain versions of what they compute."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (
    bpe, dom, embeddings, mixing, pages, quality, sharding, similar_texts, substrings, token_counts, toxicity,
)
from ledgerlens.llm.pretokens import rank_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdeiou"), 5)) for _ in range(400)]


def prose(words):
    """Made-up sentences of eight words."""
    picked = RNG.choice(VOCABULARY, words)
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(picked))


LONG = prose(6_000)
#: Null, empty, blank, repeated, tied and very long texts; made up for the test.
ODD = [None, "", " \t\n", "one", "one", "a b c", LONG, LONG, "é ü 😀 it's  fine", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(120) for _ in range(30)]
    rows = [(i, t, [None, "b", "a"][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").cache()


def words(text):
    return WORD.findall(text or "")


def test_every_operator_accepts_an_empty_table(docs, spark):
    none = docs.limit(0)
    ranks = rank_file(None)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    html = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        quality.judge_quality(none, quality.pick_trusted(none)), substrings.remove_repeated_passages(none),
        sharding.shard_rows(none, 8), mixing.draw_documents(none), mixing.mix_sources(none), bpe.encode_documents(none, ranks),
        similar_texts.group_similar(none), token_counts.count_tokens(none, token_counts.rank_scores(ranks)),
        toxicity.score_toxicity(none, toxicity.fit(none, labels)), embeddings.link_embeddings(vectors), pages.extract_main_text(html),
    ):
        assert result.collect() == []


def test_quality_statistics_match_a_plain_count(docs):
    rows = {r.doc_id: r for r in quality.judge_quality(docs, quality.pick_trusted(docs.limit(0))).collect()}
    for doc in docs.collect():
        w, row = words(doc.text), rows[doc.doc_id]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (doc.text or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", doc.text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert row.kept == (not row.base_failed) and abs(row.score) < 1e-9  # nothing is trusted, so no score differs


def test_quality_scores_equal_plain_log_ratios(spark):
    """Made-up texts: good ones use one half of the words, bad ones the other."""
    rows = [(i, " ".join(RNG.choice(VOCABULARY[:200] if i % 3 else VOCABULARY[200:], 60))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id % 3 <> 0 and doc_id < 60")
    judged = {r.doc_id: r for r in quality.judge_quality(docs, quality.pick_trusted(good)).collect()}
    hashed = docs.select("doc_id", quality.fold().alias("fold"), quality.ngrams(F.transform(F.split("text", " "), lambda w: F.xxhash64(w))).alias("grams"))
    grams = {r.doc_id: (r.fold, Counter(g & quality.BUCKETS - 1 for g in r.grams)) for r in hashed.collect()}
    trusted = {i for i in grams if i % 3 and i < 60}
    whole = sum((g for _, g in grams.values()), Counter())
    for doc, (fold, own) in grams.items():
        other = sum((g for i, (f, g) in grams.items() if i in trusted and f != fold), Counter())
        score = 0.0
        for bucket, n in own.items():
            share = (whole[bucket] + 1) / (whole.total() + quality.BUCKETS)
            score += n * np.log((other[bucket] + quality.PRIOR_NGRAMS * share) / (other.total() + quality.PRIOR_NGRAMS) / share)
        assert judged[doc].score == pytest.approx(score / own.total(), abs=1e-6)
    assert not any(judged[i].kept for i in range(0, 90, 3))
    assert sum(judged[i].kept for i in range(60, 90) if i % 3) >= 18


def test_every_trusted_document_is_learned_from(spark):
    ids = spark.range(60_000).selectExpr("id AS doc_id")
    assert quality.pick_trusted(ids.union(ids)).count() == 60_000


def test_shards_are_even_gapless_and_do_not_depend_on_partitions(docs):
    first = sharding.shard_rows(docs, 8).collect()
    again = sharding.shard_rows(docs.repartition(7), 8).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(8)}
    assert all(v == list(range(5)) for v in slots.values())


@pytest.mark.parametrize("total", [1, 2, 3, 7, 50, 101])
def test_permutation_reaches_every_number(spark, total):
    out = spark.range(total).select(sharding.permuted(F.col("id"), total, 3).alias("p")).collect()
    assert sorted(r.p for r in out) == list(range(total))


def test_mix_meets_targets_and_repeats_no_document_more_than_twice(docs):
    drawn = mixing.draw_documents(docs).collect()
    assert len(drawn) == docs.count() and max(len(r.shards) for r in drawn) <= 2
    sizes, taken, targets = Counter(), Counter(), {}
    for r in drawn:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    largest = max(r.size for r in drawn)
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= largest
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in drawn)


def test_encoding_equals_the_public_tokenizer_and_decodes_to_the_text(docs):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = rank_file(None)
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {r.doc_id: r for r in bpe.encode_documents(docs, ranks).collect()}
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, ranks).collect()}
    for doc in docs.collect():
        expected = other.encode_ordinary(doc.text or "")
        assert ids[doc.doc_id].ids == expected and bytes(ids[doc.doc_id].decoded) == (doc.text or "").encode()
        assert digests[doc.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()


def test_token_counts_are_those_of_the_best_cut():
    scores = {b"a": -1.0, b"b": -1.5, b"ab": -2.0, b"ba": -1.2, b"aba": -2.9, b"c": -4.0}

    def best(piece):
        cuts = [[]] if not piece else [[piece[:n], *rest] for n in range(1, 4) if piece[:n] in scores and len(piece) >= n for rest in best(piece[n:])]
        return cuts

    pieces = sorted({"".join(p).encode() for n in range(1, 6) for p in [*combinations("abacab", n)]})
    for piece, count in zip(pieces, token_counts.best_counts(pieces, scores), strict=True):
        top = max(sum(scores[x] for x in cut) for cut in best(piece))
        assert count in {len(cut) for cut in best(piece) if sum(scores[x] for x in cut) == pytest.approx(top)}


@pytest.mark.parametrize(("shingle_words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, shingle_words, percent):
    base = [words(prose(n)) for n in (5, 12, 16, 20, 40, 90, 300)]
    texts = list(ODD)
    for w in base:
        for changed in range(0, 5):
            copy = list(w)
            for i in RNG.integers(0, len(copy), changed):
                copy[i] = "changed"
            texts += [" ".join(copy), " ".join(copy[: -changed or None]).upper()]
    check_similar(spark, texts, shingle_words, percent)


def test_edited_copies_of_one_text_match_all_pairs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "LEADERS", 1)
    monkeypatch.setattr(similar_texts, "BLOCK_ROWS", 7)
    base, texts = words(prose(300)), []
    for _ in range(60):  # copies near the first text that are often not similar to each other
        copy = list(base)
        for i in RNG.integers(0, 300, int(RNG.integers(0, 12))):
            copy[i] = str(RNG.choice(VOCABULARY))
        texts.append(" ".join(copy))
    check_similar(spark, texts, 4, 85)


def check_similar(spark, texts, shingle_words, percent):
    """Compare with groups from all pairs of texts."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        w = words(text.lower() if text else text)
        sets.append({tuple(w[i : i + shingle_words]) for i in range(max(1, len(w) - shingle_words + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.group_similar(docs, shingle_words, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_corpus_keeps_one_of_texts_that_differ_in_a_few_words(spark):
    text = words(prose(100))
    edited = [*text[:30], "changed", *text[31:70], "changed", *text[71:]]  # 86 of 106 runs of five words are shared
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited)), (3, prose(100))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [1, 3]


def test_corpus_keeps_one_of_repeated_and_unnamed_rows(spark):
    """Made-up texts; the column ``id`` must not get in the way."""
    a, b, c, d = (prose(60) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (None, a), (2, b), (None, c), (None, c), (None, c + " more"), (3, d), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    unnamed = [text for doc_id, text in kept if doc_id is None and text]
    assert len(unnamed) == 1 and unnamed[0] in (c, c + " more")
    assert Counter(k for k in kept if k[1] not in unnamed) == Counter([(1, a), (1, b), (3, d), (4, ""), (4, ""), (None, None)])


def test_repeated_passage_stays_only_where_it_comes_first(spark):
    passage, texts = prose(64), [prose(80) for _ in range(6)]
    held = [f"{t}\n{passage}\n{prose(40)}" if i % 2 else t for i, t in enumerate(texts)] + [None, "", "Short. Short."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(held)], "doc_id long, text string, start string")
    out = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    assert [passage in (out[i].text or "") for i in range(6)] == [False, True, False, False, False, False]
    assert all(out[i].text.startswith(texts[i]) for i in range(6))
    assert [out[i].text for i in (0, 2, 4, 6, 7, 8)] == [held[i] for i in (0, 2, 4, 6, 7, 8)]


def test_passage_inside_sentences_is_cut_wherever_it_starts(spark):
    passages = [" ".join(RNG.choice(VOCABULARY, n)) for n in [50] * 40 + [51, 60, 100] * 10]
    rows = []
    for i, passage in enumerate(passages):
        rows += [(i, f"{prose(61)} {passage} {prose(43)}"), (100 + i, f"{prose(83)} {passage} {prose(30)}")]
    out = {r.doc_id: r for r in substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        before, passage, after = text.partition(passages[doc_id % 100])
        if doc_id < 100:
            assert out[doc_id].text == text
        else:
            assert out[doc_id].text.startswith(before) and out[doc_id].text.endswith(after)
            assert len(words(out[doc_id].text)) - len(words(before + after)) <= 20
            assert out[doc_id].n_removed_sentences > 0


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    # Invented insults mark the texts that stand for toxic ones.
    rows = [(i, prose(60) + (" you rotten gribblefink." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where((F.col("doc_id") < 300) & F.col("toxic").isNotNull()).select("doc_id", "toxic"))
    out = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [out[i].predicted for i in range(300, 400)] == [int(i % 4 == 0) for i in range(300, 400)]
    assert out[900].score == out[901].score < 0.7
    assert toxicity.drop_toxic(docs, model).count() == 302


def test_embedding_links_match_all_pairs(spark):
    x = RNG.standard_normal((60, 16))
    x = np.concatenate([x, x[:30] + 0.1 * RNG.standard_normal((30, 16)), x[:5] * 2]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None, 1.0]), (204, [])]
    out = {r.vec_id: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [out[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(out[i].n_links == 0 and out[i].kept for i in range(200, 205))
    assert all(out[i].component_id == out[int(np.flatnonzero(linked[i])[0])].component_id for i in range(len(x)))


def test_main_text_leaves_out_template_and_asides(spark):
    # Made-up pages of one host; the second notice has no telling name and is known only by its repetition.
    page = (
        "<html><head><title>t</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><div>We ship worldwide</div>"
        "<div><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n {0}<p>Second<br>line {0}</div><script>x('</p>')</script>"
        "<section id=comments><p>Nice {0}</section><footer>End</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(10, None, "<p>Alone"), (11, "https://b.example/", None), (12, "nonsense", ""), (13, "https://c.example/", "<a href='x")]
    out = {r.page_id: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i].text for i in range(6)] == [f"Title {i}\n\nFirst & bold {i}\n\nSecond line {i}" for i in range(6)]
    assert [out[i].text for i in (10, 11, 12, 13)] == ["Alone", "", "", ""]
    assert out[0].n_chars == len(out[0].text)


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>t</title><body><p>one</p>", "one"),  # the head has no end tag
    ("<body class='has-sidebar'><article><p>a</p><h2 id='related-work'>Related</h2><section id='related-work'><p>b</p></section></article>",
     "a\n\nRelated\n\nb"),
    ("<div class='with-sidebar'><article><p>a</p><div class='share'>x</div></article><section class='comments'><article>c</article></section></div>", "a"),
    ("<div class='page has-sidebar'><p>long long text</p><div class='sidebar'>s</div></div>", "long long text"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\n\nafter"),
])
def test_main_text_survives_unusual_markup(page, text):
    assert "\n\n".join(block.text for block in dom.main_blocks(dom.parse(page))) == text


def test_each_set_is_paired_with_its_closest_ones_only():
    rule = similar_texts.Rule(4, 85)
    shingles = np.arange(100, dtype=np.uint64)
    held = [np.append(shingles, np.uint64(1000 + i)) for i in range(80)]  # all similar to each other
    sketches = similar_texts.parity_sketches(np.repeat(np.arange(80), 101), np.concatenate(held), 80)
    same = pa.array(np.zeros(80, np.int64))
    cell = pa.RecordBatch.from_arrays(
        [same, same, same, pa.array(range(80)), pa.array([101] * 80), pa.array(range(80)), pa.array(sketches)],
        ["key", "cell", "block", "set_id", "n", "part", "sketch"])

    def pairs(most):
        return pa.Table.from_batches(similar_texts._closest(rule, most, iter([cell]))).to_pylist()

    assert len(pairs(4)) == 4 * 80 and all(p["more"] for p in pairs(4))
    assert len(pairs(79)) == 79 * 80 and not any(p["more"] for p in pairs(79))


def test_edited_copies_hang_together_when_few_are_checked_at_once(spark, monkeypatch):
    for name, value in (("LEADERS", 1), ("CLOSEST", 1), ("MORE", 2)):
        monkeypatch.setattr(similar_texts, name, value)
    base, texts = words(prose(300)), []
    for _ in range(60):
        copy = list(base)
        for i in RNG.integers(0, 300, int(RNG.integers(0, 14))):
            copy[i] = str(RNG.choice(VOCABULARY))
        texts.append(" ".join(copy))
    check_similar(spark, texts, 4, 85)
