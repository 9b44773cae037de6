"""Conversation repair, language identification and token alignment against brute force.

All turns and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadmill.llm import conversation_repair, languages, token_alignment
from leadmill.llm.word_codes import tokenizer_file

TURNS = "conv_id long, turn long, role string, text string, place int, audit string"


def all_repairs(turns, most_inserted=2):
    """Cost and edits of every way to repair a few (role initial, fault) turns."""
    blocks = [[("I" * n) + e for n in range(most_inserted + 1) for e in "DKR"] for _ in turns]
    for ends in product(*blocks, ["I" * n for n in range(most_inserted + 1)]):
        audit, cost, roles, rows = "".join(ends), 0, "", iter(turns)
        for edit in audit:
            role, fault = next(rows) if edit != "I" else (None, None)
            if edit == "D":
                cost += 4
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += 3 * (edit != "K") + 3 * (fault == "truncated")
            roles += role if edit == "K" else "a" if roles.endswith("u") else "u"
        else:
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


def test_edits_are_the_cheapest_and_smallest():
    roles, faults = "sua?", ("", "truncated", "blank", "duplicate")
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice(roles), rng.choice(faults)) for _ in range(rng.randint(0, 4))]
        turns = [t for t in turns for _ in range(rng.choice((1, 1, 2)))][:4]
        symbols = np.array([4 * roles.index(r) + faults.index(f) for r, f in turns], np.int8)
        assert conversation_repair.cheapest_edits(symbols) == min(all_repairs(turns))


def test_long_runs_take_the_best_of_each_pair():
    users = np.full(100_001, 4, np.int8)  # sound user turns only
    cost, audit = conversation_repair.cheapest_edits(users)
    assert cost == 3 * 50_001 and audit.count("K") + audit.count("R") == 100_001


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),                      # nothing to do
        (2, 5, "user", "Why?"), (2, None, "system", "Be kind."),                   # null turn first, answer missing
        (3, 0, "user", "Yes."), (3, 0, "user", "Yes."), (3, 4, "assistant", "No"),  # copy, gap, truncated
        (4, 0, None, None), (None, 0, "user", " "), (None, 1, "assistant", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    plans = conversation_repair.plan_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 0, 0, 0, 0, 3, "KKI"), 3: (3, 0, 1, 1, 1, 7, "KDK"),
        4: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 3, "KK")}
    repaired = conversation_repair.repaired_turns(turns, plans)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[2] == ["system:Be kind.", "user:Why?", "assistant:"] and texts[3] == ["user:Yes.", "assistant:No"]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    empty = turns.limit(0)
    assert conversation_repair.repaired_turns(empty, conversation_repair.plan_repairs(empty)).count() == 0


LANGUAGES = {"en": "the house and a tree stood there with other things", "de": "das haus und ein baum stand dort mit anderen dingen",
             "ru": "дом и дерево стояли там с другими вещами"}


@pytest.fixture(scope="module")
def language_docs(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(LANGUAGES[lang].split(), k=rng.randint(3, 30))), lang)
            for i, lang in enumerate(["en", "de", "ru"] * 40)]
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, lang string, lang_pred string, score double")


def test_words_then_ngrams_decide(spark, language_docs):
    model = languages.fit_languages(language_docs)
    texts = {1: "there stood the tree", 2: "dinge baumhaus", 3: "ДЕРЕВО!", 4: None, 5: "12 + 3 = ²?", 6: "", 7: "漢字",
             8: "und " * 200_000, 9: "housetree"}
    docs = spark.createDataFrame([(i, t, "fr") for i, t in texts.items()], "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify_languages(docs, model).collect()}
    assert {i: lang for i, (lang, _) in got.items() if i != 7} == {
        1: "en", 2: "de", 3: "ru", 4: "und", 5: "und", 6: "und", 8: "de", 9: "en"}
    assert got[7][0] in LANGUAGES and got[4][1] == 0 and all(0 <= score <= 1 for _, score in got.values())
    # A known word scores by its frequency among all known words of a language.
    counts = Counter(w for r in language_docs.collect() if r["lang"] == "en" for w in r["text"].split())
    known = {w: n for w, n in counts.items() if n >= languages.KNOWN_FROM}
    row = model.scores[model.words["house"], model.languages.index("en")]
    assert row == pytest.approx(np.log((known["house"] + 0.5) / (sum(known.values()) + 1)), rel=1e-5)


def test_forgetting_words_changes_no_score(language_docs):
    model = languages.fit_languages(language_docs)
    small, large = languages.WordScores(model, remembered=2), languages.WordScores(model)
    text = "housing treehouse baumes the othering dingen стоял " * 3
    assert small.identify(text) == pytest.approx(large.identify(text))


def test_without_labels_nothing_is_determined(spark, language_docs):
    model = languages.fit_languages(language_docs.limit(0))
    assert {tuple(r)[1:] for r in languages.identify_languages(language_docs, model).collect()} == {("und", 0.0)}
    assert languages.identify_languages(language_docs.limit(0), model).count() == 0


def byte_characters():
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


def aligned_by_walking(texts):
    """The operator's columns, from both libraries and a walk along the bytes."""
    a_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_alignment.PIECE_FILE))
    byte_of, rows, counts = byte_characters(), {}, Counter()
    for doc_id, text in texts.items():
        rows[doc_id] = (0, 0, 0, ""), []
        if not text:
            continue
        a, b = a_side.encode(f" {text}", add_special_tokens=False), b_side.encode(text)
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                   else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            continue
        groups, left, right, ahead = [], [], [], 0
        a_tokens, b_tokens = zip(a.ids, a_bytes), zip(b, b_bytes)
        while sum(len(g[0]) for g in groups) < len(a_bytes):
            token, piece = next(a_tokens if ahead <= 0 else b_tokens)
            (left if ahead <= 0 else right).append(token)
            ahead += len(piece) if ahead <= 0 else -len(piece)
            if ahead == 0:
                groups.append((left, right))
                left, right = [], []
        links = [pair for g in groups for pair in product(*g)]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows[doc_id] = (len(a_bytes), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest()), links
        counts.update(set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {i: (i, *row[:3], len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), row[3])
            for i, (row, links) in rows.items()}


def test_tokens_are_aligned(spark):
    rng = random.Random(2)
    texts = dict(enumerate([None, "", "a", " ", "  a  b", "▁x", "<0x41> <s> <|endoftext|>", "日本語" * 30, "é" * 99, "\n\n a\t\tb",
                            "🙂🙃" * 50, "=-" * 3000, "x" * 50_000]))
    texts |= {100 + i: "".join(rng.choices("ab eé日.,0\n", k=rng.randint(1, 80))) for i in range(60)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n_a int, chunk string")
    files = tokenizer_file(token_alignment.RANK_FILE), tokenizer_file(token_alignment.PIECE_FILE)
    expected = aligned_by_walking(texts)
    for chunk_pairs in (50, 1 << 20):
        got = token_alignment.align_documents(docs, *files, chunk_pairs=chunk_pairs)
        assert {r["doc_id"]: tuple(r) for r in got.collect()} == expected
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0


def test_groups_with_many_links_combine_equal_ids(monkeypatch):
    tokenizers = token_alignment.load_tokenizers(*(tokenizer_file(f) for f in (token_alignment.RANK_FILE, token_alignment.PIECE_FILE)))
    texts = ["=-" * 500 + " 日本語" * 9, "naïve ---- façade"]
    plain = [(f, p.tolist(), t.tolist()) for f, p, t in token_alignment.align_texts(texts, tokenizers)]
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 1)
    assert [(f, p.tolist(), t.tolist()) for f, p, t in token_alignment.align_texts(texts, tokenizers)] == plain
