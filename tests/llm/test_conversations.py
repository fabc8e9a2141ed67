"""Chat formatting and turn repair on small made-up conversations."""

import os
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from barsmith.llm import chat_format, turn_repair

SCHEMA = "conv_id int, turn long, role string, text string, audit string, edit int, letters string"
TEXTS = st.lists(st.sampled_from(["<", "|", "\\", ">", "end", "<|end|>", "<|endoftext|>", " ", "é", "日", "word", "\n", "."]), max_size=12).map("".join)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, long and repeated turns, a lost conversation id, and columns named like internal ones."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "No end"),
            (2, None, None, None), (2, 3, "tool", ""), (3, 1, "user", "x" * 300_000), (3, 2, "assistant", "<|end|> <|turn|>user<|text|> \\"), (None, 1, "user", "Who?")]
    return spark.createDataFrame([(*r, "z", 1, "q") for r in rows], SCHEMA)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_escaping_is_reversible_and_hides_marks(text):
    hidden = chat_format.escape(text)
    assert chat_format.unescape(hidden) == text and "<|" not in hidden


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|end|>"]), TEXTS), min_size=1, max_size=6))
def test_mask_covers_exactly_the_assistant_texts(turns):
    text, spans = chat_format.render(turns)
    ids, ends = chat_format.encode(text)
    assert chat_format.read_turns(text) == turns and ends[-1] == len(text.encode())
    learned = chat_format.read_loss(text, ids, chat_format.loss_mask(ends, spans).astype(np.uint8))
    assert learned == [t for role, t in turns if role == "assistant" and t]


def test_encoding_equals_a_tokenizer_that_knows_the_marks():
    plain = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    plain.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in chat_format.MARKS])
    text, _ = chat_format.render([("user", "How much is 12 <|end|>?"), ("assistant", "  It's 日本 \n\n é."), ("user", "")])
    assert chat_format.encode(text)[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_formatted_conversations_read_back(spark, odd, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_CHARS", 5)
    formatted = chat_format.format_conversations(odd)
    found = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    turns = [("assistant", "Hello!"), ("assistant", "Hello!")]
    turns = [("system", "Be kind."), ("user", "Hi there."), *turns, ("user", "No end")]
    assert found[1].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (5, 12, sha256(b"Hello!Hello!").hexdigest())
    assert set(found) == {None, 1, 2, 3} and found[2].n_turns == 2 and found[3].loss_chars == len("<|end|> <|turn|>user<|text|> \\")
    assert chat_format.conversation_digests(chat_format.format_conversations(odd.limit(0))).count() == 0


def brute_force(letters):
    """Try every list of edits with at most two inserted turns in each gap."""
    best = None
    for inserts in product(("", "I", "II"), repeat=len(letters) + 1):
        for edits in product("KRD", repeat=len(letters)):
            states, cost = [turn_repair.NOTHING], 5 * len("".join(inserts))
            for i in range(len(letters) + 1):
                for edit in ("" if i == 0 else edits[i - 1]) + inserts[i]:
                    state, letter = states[-1], letters[i - 1] if i else ""
                    if edit == "D":
                        cost += 2
                        continue
                    if edit != "I":
                        if letter.isdigit():
                            state = None
                        cost += (edit == "R") + 5 * letter.isupper()
                    turn = 3 if state == 2 else 2
                    if edit == "K":
                        turn = {"s": 1, "u": 2, "a": 3}.get(letter.lower())
                    if state is None or turn not in {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}[state]:
                        state = None
                        break
                    states.append(turn)
                else:
                    continue
                break
            else:
                if states[-1] in (0, 3):
                    audit = "".join(e + i for e, i in zip(("", *edits), inserts))
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_brute_force():
    strings = ["".join(p) for n in range(3) for p in product("suaoSUAO04", repeat=n)] + ["aus", "uua", "usa", "Ua0", "uau", "aua", "ooo", "s5u"]
    assert turn_repair.cheapest_edits(strings) == [brute_force(s) for s in strings]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text("suaUA0o", max_size=60), min_size=1, max_size=6), st.integers(1, 40))
def test_rules_change_no_result(strings, times):
    strings = [s * times for s in strings]
    found = turn_repair.cheapest_edits(strings)
    symbols, rules = turn_repair.replace_pairs(strings)
    spell = lambda x: chr(x) if x < 128 else "".join(map(spell, rules[x - 128]))
    assert ["".join(map(spell, s.tolist())) for s in symbols] == strings
    for string, result in zip(strings, found):
        row = turn_repair.INSERTS[turn_repair.NOTHING]
        for letter in string:
            row = turn_repair.advance(row, turn_repair.turn_matrix(letter))
        cost, audit = min((row[s][0], str(row[s][1])) for s in (turn_repair.NOTHING, turn_repair.ASSISTANT) if s in row)
        assert result == (cost, audit)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("DK", max_size=90), max_size=5), st.lists(st.text("DK", max_size=90), max_size=5))
def test_ropes_compare_like_strings(a, b):
    left, right = (sum(map(turn_repair.Rope, x), turn_repair.Rope()) for x in (a, b))
    assert (str(left), str(right)) == ("".join(a), "".join(b)) and (left < right) == ("".join(a) < "".join(b))


def test_repaired_turns(spark, odd, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK", 2)
    report = {r.conv_id: r for r in turn_repair.repair_report(odd).collect()}
    r = report[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 1, 1, 1, 4, "KKKDD")
    assert r.repaired_sha256 == sha256(b"system:Be kind.\nuser:Hi there.\nassistant:Hello!").hexdigest()
    assert (report[2].audit, report[2].blank, report[2].repaired_sha256) == ("DD", 2, sha256(b"").hexdigest())
    assert set(report) == {None, 1, 2, 3} and report[None].audit == "D"
    turns = turn_repair.repair_turns(odd, turn_repair.plan_repairs(odd)).filter("conv_id = 1").orderBy("place").collect()
    assert [(t.role, t.edit) for t in turns] == [("system", "K"), ("user", "K"), ("assistant", "K")]
    assert turn_repair.repair_report(odd.limit(0)).count() == 0
