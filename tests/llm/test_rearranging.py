"""Fill-in-middle, sentence pieces and conversation repair. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from keyphrase.llm import conversations, fill_in_middle, jobs, sentence_pieces
from tests.conftest import sf_dir

TEXTS = [
    None, "", " ", "\n\t ", "a", "a  b ", "says <M> itself", "<", "<<S", "é́ ½ ２ x   y", "日本語 テキスト", "x" * 5000, "word " * 3000, "tie tie",
    "tie tie", "▁ marked▁word", "\0 \x85  ", "🙂🙂 ok", " " * 300, "<s></s><0x0A><unk>",
]
SCHEMA = "doc_id long, text string, form string, piece_ids string, restored string, place string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    parts = ["the", "an", "é", "12", ".", "  ", " ", "\n", "<", "P>", "<S", "▁", "Ab", "日"]
    return TEXTS + ["".join(r.choices(parts, k=r.randint(0, 90))) for _ in range(150)]


def table(spark, texts):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_middle_moves_by_the_key_and_comes_back(spark, texts):
    moved = fill_in_middle.fill_in_middle(table(spark, texts), percent=80, suffix_first_percent=50)
    rows = fill_in_middle.restore_documents(moved).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = sha256(f"42:{row.doc_id}")
        one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
        form, expected = "plain", text
        if text and not re.search("<[PSM]>", text) and chance % 100 < 80:
            form = "spm" if order % 100 < 50 else "psm"
            expected = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n_units, row.form, row.rearranged) == (len(units), form, expected)
        assert (row.prefix_chars, row.middle_chars, row.restored, row.place) == (*sizes, text, "x")
    assert fill_in_middle.fill_in_middle(table(spark, texts).limit(0)).count() == 0


def test_pieces_equal_library(spark, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = jobs.tokenizer_file(jobs.PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(table(spark, texts), path), path)
    rows = coded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert (row.piece_ids, row.decoded, row.form) == (expected, library.decode(expected), "x")
    assert sentence_pieces.encode_documents(table(spark, texts).limit(0), path).count() == 0


def test_pieces_survive_a_full_table(monkeypatch):
    with open(jobs.tokenizer_file(jobs.PIECES), "rb") as f:
        model = sentence_pieces.PieceModel(f.read())
    expected = [part.tolist() for part in model.encode(["hello world", "world hello"])]
    monkeypatch.setattr(sentence_pieces, "TABLE_CHARS", 0)
    assert [part.tolist() for part in model.encode(["hello world", "world hello"])] == expected
    for word in ("▁hello", "▁▁▁▁▁▁▁x", "▁日本語のテキスト", "▁unbelievably"):
        assert model.join_short(word) == list(model.join_long(word))
    assert model.decode(*model.encode(["", "hello  world"])) == ["", "hello  world"]


def test_digests_of_pieces_and_rearranged_texts(spark):
    tables = sf_dir("odd")
    texts = {r.doc_id: r.text or "" for r in jobs.documents(spark, tables).collect()}
    for row in jobs.rearrange_documents(spark, tables).collect():
        assert row.restored_sha256 == sha256(texts[row.doc_id])
        assert row.form != "plain" or row.output_sha256 == row.restored_sha256
    for row in jobs.encode_pieces(spark, tables).collect():
        assert row.decoded_sha256 == sha256(texts[row.doc_id])


def turn(role, fault=None, number=0):
    return conversations.Turn(number, role, f"{role} {number}.", fault)


def described(edits):
    edits = list(edits)
    return sum(e.cost() for e in edits), "".join(e.kind for e in edits), [f"{e.role}:{e.text()}" for e in edits if e.role is not None]


def every_repair(turns):
    """All edits with up to two insertions in a row that give a proper conversation."""
    inserts = [list(p) for n in range(3) for p in itertools.product(("user", "assistant"), repeat=n)]
    choices = []
    for t in turns:
        edits = [conversations.Edit("D", None, t)]
        if t.fault not in ("blank", "duplicate"):
            edits += [conversations.Edit("K", t.role, t), *(conversations.Edit("R", r, t) for r in ("user", "assistant"))]
        choices += [inserts, [[e] for e in edits]]
    for parts in itertools.product(*choices, inserts):
        edits = [e if isinstance(e, conversations.Edit) else conversations.Edit("I", e, None) for part in parts for e in part]
        if re.fullmatch("(s?(ua)+)?", "".join(e.role[:1] for e in edits if e.role is not None)):
            yield described(edits)


def test_repair_is_the_cheapest_of_all():
    roles, faults = ["user", "assistant", "system", "tool"], [None, "blank", "truncated"]
    r = random.Random(8)
    for size in (0, 1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 3, 3, 3):
        turns = [turn(r.choice(roles), r.choice(faults), i) for i in range(size)]
        assert described(conversations.edits(turns)) == min(every_repair(turns))


def whole_strings(turns):
    """The same search with complete strings in every state."""
    best = {conversations.START: (0, "", ())}
    steps = [None, *turns]
    for t in steps:
        new = dict(best) if t is None else {}

        def offer(state, found):
            if state is not None and (state not in new or found[:2] < new[state][:2]):
                new[state] = found

        for state, (cost, kinds, lines) in best.items() if t else ():
            offer(state, (cost + 2, kinds + "D", lines))
            if t.fault in ("blank", "duplicate"):
                continue
            cost += 5 if t.fault == "truncated" else 0
            offer(conversations.AFTER.get((state, t.role[:1])), (cost, kinds + "K", (*lines, f"{t.role}:{t.text}")))
            for initial, role in (("u", "user"), ("a", "assistant")):
                offer(conversations.AFTER.get((state, initial)), (cost + 1, kinds + "R", (*lines, f"{role}:{t.text}")))
        for initial, role in (("u", "user"), ("a", "assistant")):
            for state, (cost, kinds, lines) in list(new.items()):
                offer(conversations.AFTER.get((state, initial)), (cost + 5, kinds + "I", (*lines, f"{role}:")))
        best = new
    cost, kinds, lines = min(best[s] for s in (conversations.START, conversations.ASSISTANT) if s in best)
    return cost, kinds, list(lines)


def test_long_repairs_equal_a_search_with_whole_strings():
    r = random.Random(6)
    for roles in (["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["tool"], ["user"], ["assistant", "system"]):
        for weights in ([6, 1, 1, 1], [1, 0, 0, 0], [1, 5, 5, 1], [1, 0, 0, 4]):
            turns = [turn(r.choice(roles), r.choices([None, "blank", "duplicate", "truncated"], weights)[0], i) for i in range(60)]
            assert described(conversations.edits(turns)) == whole_strings(turns)


def test_open_turns_stay_few():
    repair, done = conversations.Repair(), 0
    for i in range(3000):
        done += len(list(repair.read(turn(("user", "assistant")[i % 2], "blank" if i % 9 == 4 else None, i))))
        assert i - done < 30


def test_conversations_of_a_table(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", " "), (1, 7, "user", "Bye"),
        (2, None, "system", "Be kind."), (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 1, None, "Because."),
        (3, 5, "user", None), (None, 1, "assistant", "Yes."),
    ]
    schema = "conv_id long, turn long, role string, text string, cost string"
    df = spark.createDataFrame([(*row, "x") for row in rows], schema).repartition(4)
    report = {r.conv_id: r for r in conversations.report_repairs(df).collect()}
    assert set(report) == {1, 2, 3, None}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(report[1]) == (3, 1, 1, 1, 2, 6, "KKDDD")
    assert report[1].repaired_sha256 == sha256("user:Hi.\nassistant:Hello.")
    assert counts(report[2]) == (0, 0, 1, 0, 2, 3, "KKDR")
    assert counts(report[3]) == (0, 1, 0, 0, 0, 2, "D") and report[3].repaired_sha256 == sha256("")
    assert counts(report[None]) == (0, 0, 0, 0, 0, 2, "D")
    repaired = conversations.repair_conversations(df).where("conv_id = 2").orderBy("place").collect()
    assert [(r.edit, r.fault, r.turn, r.role, r.text) for r in repaired] == [
        ("K", None, None, "system", "Be kind."), ("K", None, 0, "user", "Why?"), ("D", "duplicate", 0, None, None), ("R", None, 1, "assistant", "Because."),
    ]
    assert conversations.report_repairs(df.limit(0)).count() == 0
