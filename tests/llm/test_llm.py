"""Operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyphrase.llm import (
    bpe, components, exact_dedup, jobs, language_model, mixing, personal_data, quality, simhash, token_counts, toxicity,
)
from keyphrase.llm.storage import saved

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "a  b", "it's 're'll ''s 'st", "日本語 é́ ½ ２ x   y", "<|endoftext|> x<|endoftext|>",
    "x" * 5000, "word " * 3000, "tie tie tie", "tie tie tie", "\x1c\x1d \x85", "don't\r\n\r\nstop!!!", "🙂🙂 ok",
]
SCHEMA = "doc_id long, text string, source string, lang string, score string, token_ids string, size string"


def table(spark, texts, **columns):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None if i % 7 == 0 else "en", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    syllables = ["the", "an", "ti", "on", "er", "é", "ß", "'s", "12", ".", ",", "  ", "\n", "|", "Ab"]
    made = ["".join(r.choice(syllables) + r.choice(["", "", " "]) for _ in range(r.randint(0, 400))) for _ in range(60)]
    return ODD_TEXTS + made


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_bpe_equals_library_and_round_trips(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = jobs.tokenizer_file(jobs.RANKS)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.encode_documents(table(spark, texts), path)
    again = coded.withColumn("again", bpe.decode("token_ids", spark, path))
    for row in again.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert row.decoded == row.again == text.encode()
    empty = bpe.encode_documents(table(spark, texts).limit(0), path)
    assert empty.count() == 0


def test_long_and_short_pieces_merge_alike():
    with open(jobs.tokenizer_file(jobs.RANKS), "rb") as f:
        known = bpe.vocabulary(f.read())
    pieces = [b"x" * 100, b"abcdefgh" * 16, b"the", "é".encode() * 40]
    assert known.merge_side_by_side(pieces, 128) == [known.merge_alone(p) for p in pieces]


def test_token_counts_equal_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.tokenizer_file(jobs.TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    for row in token_counts.count_document_tokens(table(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 1024)


def test_token_counts_survive_a_full_table():
    with open(jobs.tokenizer_file(jobs.TOKENIZER), encoding="utf-8") as f:
        merges, _ = token_counts.read_tokenizer(f.read())
    small = token_counts.PieceTransducer(token_counts.MergeRules(merges), max_states=5)
    data = np.frombuffer(b" hello world again", np.uint8)
    starts = data == 32
    assert small.counts(data, starts).sum() == small.counts(data, starts).sum() == 3


def test_token_counts_of_a_million_letters_in_bounded_memory():
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.tokenizer_file(jobs.TOKENIZER)
    with open(path, encoding="utf-8") as f:
        transducer = token_counts.PieceTransducer(token_counts.MergeRules(token_counts.read_tokenizer(f.read())[0]), max_states=20_000)
    text = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    data = np.frombuffer(text.encode(), np.uint8)
    counts = transducer.counts(data, np.arange(len(data)) == 0)
    assert len(transducer.states) <= 20_001 and len(transducer.next) <= 32_768
    assert counts.sum() == len(tokenizers.Tokenizer.from_file(path).encode(text).ids)


def test_mix_reaches_targets_and_repeats(spark):
    r = random.Random(1)
    docs = table(spark, ["w " * r.randint(0, 40) for _ in range(900)] + [None, ""])
    mix = lambda: mixing.mix_sources(docs, F.array("source"), mixing.weighted_targets((3, 1, 2), 1.5, 2)).collect()
    rows = mix()
    assert {(x.doc_id, x.taken) for x in rows} == {(x.doc_id, x.taken) for x in mix()}
    taken, target = Counter(), {}
    for x in rows:
        assert 0 <= x.taken <= 2 * x["size"]
        taken[x.source] += x.taken
        target[x.source] = x.targets[0]
    assert len(rows) == 902 and all(abs(taken[s] - target[s]) <= 40 for s in target)


def test_flow_shares_overlapping_sources():
    given = mixing.route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 20}, 2)
    assert sum(given.values()) == 40 and all(10 <= n <= 20 for n in given.values())
    assert mixing.route_words({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2) == {("a",): 10, ("a", "b"): 10}
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100, 2) == {"a": 20.0, "b": 80.0}


def test_flow_has_the_least_cost_of_all_routings():
    r = random.Random(5)
    for _ in range(40):
        sizes = {p: r.randint(1, 3) for p in (("a",), ("a", "b"), ("b", "c"), ("d",)) if r.random() < 0.8}
        quotas = {s: r.randint(0, 5) for s in "abcd"}
        ways = []
        for words in itertools.product(*(range(2 * size + 1) for size in sizes.values())):
            shares = itertools.product(*([n] if len(p) == 1 else range(n + 1) for p, n in zip(sizes, words)))
            for first in shares:
                filled = Counter()
                for p, n, one in zip(sizes, words, first):
                    filled[p[0]] += one
                    filled[p[-1]] += n - one
                if all(filled[s] <= quotas[s] for s in filled):
                    ways.append((-sum(words), sum(max(0, n - size) for n, size in zip(words, sizes.values()))))
        given = mixing.route_words(sizes, quotas, 2)
        assert (-sum(given.values()), sum(max(0, given[p] - sizes[p]) for p in sizes)) == min(ways)


def test_ten_thousand_separate_sources_are_planned_in_seconds():
    sizes = {(f"s{i}",): i % 90 + 1 for i in range(10_000)}
    began = time.monotonic()
    given = mixing.route_words(sizes, {f"s{i}": 100 for i in range(10_000)}, 2)
    assert time.monotonic() - began < 5 and all(given[p] == min(100, 2 * n) for p, n in sizes.items())


def test_quality_measures_and_limits(spark, texts):
    good = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(120)]
    bad = [" ".join(f"w{j}###" for j in range(80)), "few words", "same again and " * 40]
    every = [*texts, *good, *bad]
    rows = {x.doc_id: x for x in quality.judge(saved(quality.measure(table(spark, every)), "measured"), broadcast_groups=0).collect()}
    for i, text in enumerate(every):
        found = words(text)
        runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        twice = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if twice[run] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == expected
    start = len(texts)
    assert all(rows[i].kept for i in range(start, start + len(good)))
    assert not any(rows[i].kept for i in range(start + len(good), len(every)))


def test_small_sources_are_judged_by_their_language(spark):
    r = random.Random(9)
    text = lambda size: " ".join("".join(r.choice("กขคงจชซญดต") for _ in range(size)) for _ in range(60))
    rows = [("en", "web", text(5))] * 400 + [("th", "web", text(30))] * 120 + [("th", "blog", text(30))] * 5 + [("ja", "blog", text(30))] * 5
    rows += [("th", "blog", text(90))]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, lang string, source string, text string")
    kept = {x.doc_id for x in quality.judge(saved(quality.measure(docs), "measured")).where("kept").collect()}
    assert kept == set(range(len(rows) - 1))


def test_exact_groups_equal_grouping_by_text(spark, texts):
    every = [*texts, *("copy of this" + " " * (i % 3) for i in range(50))]
    docs = table(spark, every)
    groups = {}
    for i, t in enumerate(every):
        groups.setdefault("".join(words(t)), []).append((-len(t or ""), i))
    for row in exact_dedup.exact_groups(docs).collect():
        body = "".join(words(every[row.doc_id]))
        keep = min(groups[body])[1]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(groups[body]), keep == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_golomb_code_round_trips():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 1000))
    for low_bits in (25, 30, 39):
        assert (exact_dedup.golomb_decode(*exact_dedup.golomb_encode(values, low_bits), len(values), low_bits) == values).all()


def test_simhash_links_equal_brute_force(spark, monkeypatch):
    r = np.random.default_rng(5)
    prints = np.unique(r.integers(-(1 << 62), 1 << 62, 150)[:, None] ^ (np.int64(1) << r.integers(0, 62, (150, 6)))).tolist() + [0]
    parent = {p: p for p in prints}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    monkeypatch.setattr(simhash, "TILE_PRINTS", 2)
    links = simhash.print_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2)
    found = {x.node: x.root for x in components.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_near_copies_of_odd_texts(spark, texts):
    docs = table(spark, texts)
    rows = {x.doc_id: x for x in simhash.near_groups(docs).collect()}
    assert len(rows) == len(texts) and {rows[i].component_id for i in (0, 1, 2, 3)} == {0}
    assert rows[12].component_id == rows[11].component_id
    assert simhash.drop_near_copies(docs).count() == len({x.component_id for x in rows.values()})


def test_repeated_keys_keep_their_other_texts(spark):
    first, second = "one text that two rows have in common", "something else was written over here yesterday"
    docs = spark.createDataFrame([(1, first), (2, first), (2, second), (3, second)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_copies(docs).collect())) == [(1, first), (2, second)]


def test_personal_data_spans(spark):
    tagger = personal_data.default_tagger()
    rows = personal_data.example_rows(200, seed=77)
    expected = [set(spans) for _, spans in rows]
    found = [set(s) for s in personal_data.decoded_spans([t for t, _ in rows], tagger)]
    right = sum(len(a & b) for a, b in zip(expected, found))
    assert right >= 0.95 * sum(map(len, expected)) and right >= 0.95 * sum(map(len, found))
    docs = table(spark, [*ODD_TEXTS, "mail a.b@c.org, call (980) 555-6268 or +1 (980) 555-6268, 4111 1111 1111 1111 at 10.0.0.1 not 10.0.0.300"])
    last = {x.doc_id: x.personal_data for x in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.base) for s in last[len(ODD_TEXTS)]] == [("email", True), ("phone", False), ("phone", True), ("card", True), ("ip", True)]
    assert not any(last[i] for i in range(len(ODD_TEXTS)))


def test_long_lists_of_numbers_lose_none():
    r = random.Random(12)
    d = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    numbers = [f"({d(3)}) {d(3)}-{d(4)}" for _ in range(600)]  # made-up phone numbers
    text = "\n".join(["Call one of these:", *numbers])
    found = personal_data.decoded_spans([text], personal_data.default_tagger())[0]
    assert [text[a:b] for a, b, _ in found] == numbers


def test_spelled_out_addresses_without_digits(spark):
    # made-up addresses
    docs = table(spark, ["Please write to anna at example dot org about it", "we met at noon and talked at length"])
    found = {x.doc_id: x.personal_data for x in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.begin, s.end) for s in found[0]] == [("email", 16, 39)] and not found[1]


def test_language_model_counts_and_held_out_score(spark, monkeypatch):
    r = random.Random(4)
    pairs = {"der": ["hausen", "zeiten"], "the": ["housing", "timing"], "la": ["maison", "saison"]}
    made = [" ".join(f"{k} {r.choice(pairs[k])}{r.randint(0, 9)}" for k in [r.choice(list(pairs))] * 30) for _ in range(150)]
    docs = table(spark, [*ODD_TEXTS, *made])
    train = docs.where("doc_id % 5 != 1").select("text")
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    rows = language_model.score_texts(docs, language_model.learn_language_model(train)).collect()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    every = [*ODD_TEXTS, *made]
    counts = Counter(w for i, t in enumerate(every) if i % 5 != 1 for w in split(t))
    whole = np.log10(sum(counts.values()) + len(counts) + 1)
    for x in rows:
        tokens = split(every[x.doc_id])
        assert (x.n_tokens, x.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert x.base_score == pytest.approx(sum(np.log10(counts[w] + 1) - whole for w in tokens))
    held = [x for x in rows if x.doc_id % 5 == 1 and x.doc_id >= len(ODD_TEXTS)]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)


def test_frequent_words_have_vectors_of_their_own(spark):
    r = random.Random(14)
    # the spelling of these words says nothing about what follows them
    nouns, verbs = ([a + b + "xxx" for a in letters for b in "abcde"] for letters in ("pqr", "stu"))
    follows = {w: (verbs[i], verbs[i - 1]) for i, w in enumerate(nouns)}
    made = [" ".join(f"{w} {r.choice(follows[w])}" for w in r.choices(nouns, k=40)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    train, held = docs.where("doc_id % 5 != 1").select("text"), docs.where("doc_id % 5 = 1")
    words, classes = (language_model.learn_language_model(train, least_uses=n) for n in (100, 1 << 40))
    assert len(words.vectors.hashes) == 30 and len(classes.vectors.hashes) == 0
    score = lambda model: language_model.score_texts(held, model).agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert score(words) > score(classes) + 0.1

    every = np.arange(words.vectors.first[-1])
    for _ in range(5):
        far, near = r.choices(every.tolist(), k=2)
        tokens = np.stack([np.full(len(every), far), np.full(len(every), near), every], axis=1).ravel()
        assert (10 ** words.vectors.log_chances(tokens, np.arange(2, len(tokens), 3))).sum() == pytest.approx(1, abs=1e-4)
    for c in range(language_model.CLASSES - 1):  # words without vectors share out what their class leaves them
        assert 0 < 10 ** words.unseen[c] <= 0.5


def made_up_vectors(scale: float) -> language_model.WordVectors:
    r, n = np.random.default_rng(3), language_model.CLASSES
    first = np.concatenate([np.arange(n) * 4, [4 * n]])
    return language_model.WordVectors(r.normal(0, scale, (3, 5 * n, 16)).astype(np.float32), first, np.empty(0, np.int64), np.empty(0, np.int64))


@pytest.mark.parametrize("scale", [0.3, 6.0])  # the exponentials of large scores leave the range of floats
def test_chances_of_small_and_large_scores(scale):
    vectors = made_up_vectors(scale)
    n = vectors.first[-1]
    tokens = np.random.default_rng(4).integers(0, n, 3000)
    at = np.arange(2, len(tokens))
    far, near, targets = (p.astype(np.float64) for p in vectors.parts)
    scores = (far[tokens[at - 2]] + near[tokens[at - 1]]) @ targets.T
    kind = tokens[at] // 4
    whole = lambda s: s.max(axis=1) + np.log(np.exp(s - s.max(axis=1, keepdims=True)).sum(axis=1))
    inside = np.take_along_axis(scores, kind[:, None] * 4 + np.arange(4), axis=1)
    rows = np.arange(len(at))
    expected = scores[rows, n + kind] - whole(scores[:, n:]) + scores[rows, tokens[at]] - whole(inside)
    assert vectors.log_chances(tokens, at) == pytest.approx(expected / np.log(10), rel=1e-4, abs=1e-3)


def test_words_that_follow_the_same_two_are_summed_up_once(monkeypatch):
    vectors, done, exp = made_up_vectors(0.3), [], np.exp
    monkeypatch.setattr(np, "exp", lambda x, *a, **k: (done.append(np.size(x)), exp(x, *a, **k))[1])
    tokens = np.tile(np.arange(20), 500)
    vectors.log_chances(tokens, np.arange(2, len(tokens)))
    assert sum(done) < len(tokens) * language_model.CLASSES / 10


def test_tasks_without_texts_train_no_words(spark):
    docs = spark.createDataFrame([(1, "one text in many parts " * 30)], "doc_id long, text string").repartition(4)
    model = language_model.learn_language_model(docs.select("text"), least_uses=10)
    assert language_model.score_texts(docs, model).first()["n_known"] == 151


def test_toxicity_on_held_out_rows(spark):
    r = random.Random(6)
    clean = lambda: " ".join(r.choice(["river", "stone", "cloud", "walks", "under", "green"]) for _ in range(40))
    insults = ["grobnik", "snivler", "plonkard"]  # made-up insults
    texts = [clean() + (" you " + " ".join(r.sample(insults, 2)) if i % 3 == 0 else "") for i in range(240)]
    tests = ["you grobnk snivlerr " + clean()[:40], 'he said "grobnik" and left ' + clean(), clean(), None, ""]
    docs = table(spark, texts + tests)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(200, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    rows = {x.doc_id: x.predicted for x in toxicity.score_toxicity(docs, model).collect()}
    assert all(rows[i] == (i % 3 == 0) for i in range(200, 240))
    assert [rows[240 + i] for i in range(5)] == [1, 0, 0, 0, 0]
    assert toxicity.learn_toxicity(docs, labels.limit(0)).terms == ()


def test_misspelled_stems_are_found(spark):
    r = random.Random(7)
    clean = lambda: " ".join(r.choice(["river", "stone", "cloud", "walks", "under", "green"]) for _ in range(40))
    forms = ["grobniks", "grobniking", "grobniked", "grobnikish"]  # a made-up insult
    texts = [clean() + (f" you {r.choice(forms)} {r.choice(forms)}" if i % 3 == 0 else "") for i in range(240)]
    docs = table(spark, [*texts, clean() + " you grobbniks gronikish", clean() + " grounds"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert any(t.stem for t in model.terms)
    rows = {x.doc_id: x.predicted for x in toxicity.score_toxicity(docs, model).collect()}
    assert (rows[240], rows[241]) == (1, 0)


def test_ordinary_words_of_unlabelled_texts_are_no_misspelled_insults(spark):
    r = random.Random(8)
    clean = lambda: " ".join(r.choice(["river", "stone", "cloud", "walks", "under", "green"]) for _ in range(40))
    insults = ["grobnik", "snivler", "b" + "lonk" * 8]  # made-up insults, one of them long
    labelled = [clean() + (f" you {insults[i // 3 % 3]} {insults[i // 3 % 3 - 1]}" if i % 3 == 0 else "") for i in range(240)]
    towns = [clean() + " near grobnin and snivlery " for _ in range(60)]  # ordinary words, an edit away
    docs = table(spark, [*labelled, *towns, clean() + " you grobnjk snivlor", clean() + " you snivlor b" + "lonk" * 7 + "lnk"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    rows = {x.doc_id: x.predicted for x in toxicity.score_toxicity(docs, model).collect()}
    assert {rows[i] for i in range(240, 300)} == {0} and (rows[300], rows[301]) == (1, 1)


def test_automaton_equals_plain_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, start=1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    r = random.Random(9)
    made = lambda least, most: "".join(r.choices("abc", k=r.randint(least, most)))
    whole, stems = ({made(4, 9) for _ in range(12)} for _ in range(2))
    terms = tuple(toxicity.Term(t, t in stems) for t in sorted(whole | stems))
    lexicon = toxicity.LexiconAutomaton(terms)
    for word in {made(0, 12) for _ in range(3000)}:
        starts = [word[:n] for n in range(1, len(word) + 1)]
        near = any(
            (word == t.text or len(t.text) >= 5 and distance(word, t.text) <= 1) if not t.stem
            else any(s == t.text or len(t.text) >= 6 and distance(s, t.text) <= 1 for s in starts)
            for t in terms
        )
        assert bool(lexicon.match(word)) == near
        assert (getattr(lexicon.match(word), "kind", "") in ("terms", "stems")) == (word in whole - stems or any(s in stems for s in starts))


def test_addresses_with_thousands_of_digits():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1 and 10.0.0.256"
    assert personal_data.pattern_spans(text) == [(0, 5006, "ip")]
    assert not personal_data.plausible("ip", "9" * 5000 + ".1.1.1")


def test_pipeline_leaves_the_values_of_other_columns_alone(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    names = ["n_words", "size", "copies", "taken", "copy", "targets", "kept", "_rest", "_keep", "text_hash"]
    docs = jobs.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for _, stage in pipeline.STAGES[:-1]:
        rows = stage(spark, docs, "").collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_pipeline_keeps_columns_and_clean_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = jobs.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    kept = pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    for _, stage in pipeline.STAGES[1:-1]:
        assert stage(spark, docs.limit(20), "").columns == docs.columns
