"""Tokens, packing, URL rules and vector search against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from leadmill.llm import byte_bpe, packing, url_rules, vector_search
from leadmill.llm.word_codes import tokenizer_file

# Made-up texts with odd white space, scripts and special-token names.
_RNG = random.Random(3)
TEXTS = [None, "", " ", "a  b \n c ", "<|endoftext|> it's 12 %", "x" * 3000] + [
    "".join(_RNG.choice(" \n\t ab'stre12éñ\x85\xa0文😀.,!-_") for _ in range(_RNG.randint(0, 60))) for _ in range(300)]


def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string")


def test_bpe_encodes_like_the_rank_file_and_decodes(spark):
    path = tokenizer_file(byte_bpe.RANK_FILE)
    ranks = {p: i for i, p in enumerate(byte_bpe.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs(spark), path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == plain.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()


def test_packing_places_every_token_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs(spark), tokenizer_file(packing.TOKENIZER), length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(TEXTS):
        own = sorted(by_doc[i], key=lambda p: p["start"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for p in own for x in p["ids"]] == ids and {p["doc_tokens"] for p in own} == {len(ids)}
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled & (filled - 1) == 0 and filled <= 64


def test_every_sequence_has_the_mixture():
    mixture = packing.Mixture([6000, 3000, 1000, 5], length=100)
    share = defaultdict(int)
    for queue, size in enumerate([6000, 3000, 1000]):
        for _, length, sequence, _ in mixture.cuts(queue, 0, size):
            share[sequence, queue] += length
    assert all(abs(share[s, q] - want) <= 1 for s in range(99) for q, want in enumerate((60, 30, 10)))


def _tokens_by_source(spark, sizes, length):
    """Tokens of each source in each full sequence, for made-up documents of ten words stored source by source."""
    sources = [source for source, count in sizes.items() for _ in range(count)]
    table = spark.createDataFrame([(i, "a b c d e f g h i j", s) for i, s in enumerate(sources)],
                                  "doc_id long, text string, source string")
    found, filled = defaultdict(int), defaultdict(int)
    for p in packing.pack_documents(table, tokenizer_file(packing.TOKENIZER), length).collect():
        found[sources[p["doc_id"]], p["sequence_id"]] += p["length"]
        filled[p["sequence_id"]] += p["length"]
    assert sum(filled.values()) == 11 * len(sources)
    return found, [s for s, n in filled.items() if n == length]


@pytest.mark.parametrize("sizes", [
    {f"s{i}": 40 for i in range(100)},
    {"large": 4000, None: 50, **{f"s{i}": 20 for i in range(200)}},
], ids=["equal", "one-large"])
def test_each_of_many_sources_has_its_share_of_every_sequence(spark, sizes):
    found, full = _tokens_by_source(spark, sizes, 2048)
    assert len(full) > 10
    for source, count in sizes.items():
        target = 2048 * count / sum(sizes.values())
        assert all(abs(found[source, s] - target) < 2 for s in full)


def test_documents_of_tiny_sources_are_spread_over_all_sequences(spark):
    found, full = _tokens_by_source(spark, {"large": 3000, **{f"s{i}": 40 for i in range(60)}}, 64)
    middle = sorted(full)[len(full) // 2]
    for i in range(60):
        early = sum(found[f"s{i}", s] for s in full if s < middle)
        assert 40 * 11 * 0.15 < early < 40 * 11 * 0.85


def test_packing_an_empty_table_gives_no_pieces(spark):
    assert packing.pack_documents(docs(spark).limit(0), tokenizer_file(packing.TOKENIZER)).count() == 0


@pytest.mark.parametrize("url, expected", [
    ("https://www.Example.ORG/es/1", ("www.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/17?x=/es/", ("example.org", "/en/17", "example.org/en/1", "block")),
    ("http://badexample.org/es/1", ("badexample.org", "/es/1", "org/", "allow")),
    ("http://a.com/x.org/de/", ("a.com", "/x.org/de/", None, "allow")),
    ("http://casino-win.example.net/en/1", ("casino-win.example.net", "/en/1", None, "block")),
    ("http://org?a=/", ("org", "", None, "allow")),
    ("no address", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_url_verdicts(spark, url, expected):
    pages = spark.createDataFrame([(1, url), (2, "http://" + "a" * 5000 + ".org/")], "page_id long, url string")
    rows = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()}
    assert rows[1] == expected and rows[2][2:] == ("org/", "allow")


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 0.2, 8).round(1).tolist() for i in range(400)}  # coarse values make ties
    odd = {400: None, 401: [None] * 8, 402: [float("nan")] * 8, 403: [float("inf")] * 8}
    table = spark.createDataFrame(list({**vectors, **odd}.items()), "vec_id long, embedding array<float>")
    got = vector_search.top_products(table.filter("vec_id % 100 = 0"), table).collect()
    ids = np.array(list(vectors))
    whole = np.floor(np.array([vectors[i] for i in ids], np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want += [(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
