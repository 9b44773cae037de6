"""Document operators against brute force on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leadmill.llm import exact_copies, line_chunks, near_copies, repeated_passages, surrogates, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash int, kept string"


def table(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None, "s", None, 1, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = "".join(rng.choice("ab ") for _ in range(2000))
    rows = [(1, None), (2, ""), (3, "x" * 500), (4, "x" * 300 + "y"), (5, "ab" * 200), (6, "ab" * 120 + "é"), (7, "")]
    for i in range(8, 90):
        starts = [rng.randrange(1900) for _ in range(rng.randint(1, 9))]
        rows.append((i, "".join(base[a:a + rng.randint(20, 120)] + rng.choice(["", "é", "\n"]) for a in starts)))
    rows += [(i + 100, t) for i, t in rows[::7]]
    rng.shuffle(rows)
    return rows


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    got = {r["doc_id"]: r for r in exact_copies.find_exact_copies(table(spark, texts), capacity=3).collect()}
    for i, t in texts:
        own = groups[t or ""]
        assert tuple(got[i])[1:] == (max(own), len(own), i == max(own), hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_copies.drop_exact_copies(table(spark, texts)).count() == len(groups)


def test_buckets_split_until_they_fit():
    assert split([5, 5, 1, 1], 10) == [0, 0, 1, 1]
    assert split([9, 9, 1, 1], 10) == [0, 1, 2, 2]
    assert split([0, 0, 0, 99], 10) == [0, 0, 1, 2]  # one slot cannot be split


def split(sizes, capacity):
    return exact_copies.split_buckets(dict(enumerate(sizes)), capacity, max_depth=2)


def test_repeated_passages(spark, texts):
    first = {}
    for i, t in texts:
        data = (t or "").encode()
        for x in range(len(data) - 49):
            first[data[x:x + 50]] = min(i, first.get(data[x:x + 50], i))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(table(spark, texts)).collect()}
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for x in range(len(data) - 49):
            if first[data[x:x + 50]] < i:
                gone[x:x + 50] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert tuple(got[i]) == (i, len(data), int(gone.sum()), runs, kept)


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, texts):
    signs = {i: simple_fingerprint(t) for i, t in texts}
    # Chains of near fingerprints, each within four bits of the one before.
    component = {i: i for i in signs}
    changed = True
    while changed:
        changed = False
        for a in signs:
            low = min(component[b] for b in signs if (signs[a] ^ signs[b]).bit_count() <= 4)
            changed |= low < component[a]
            component[a] = low
    rows = near_copies.find_near_copies(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{signs[i]:016x}", component[i]) for i in signs}


def test_every_near_fingerprint_is_linked(spark):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    near = {center}
    while len(near) < 300:  # single links of exactly four bits
        near.add(rng.choice(sorted(near)) ^ sum(1 << b for b in rng.sample(range(64), 4)))
    nodes = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(sorted(near))]
    links = near_copies.link_fingerprints(spark.createDataFrame(nodes, "node long, bits long"))
    groups = near_copies.connected_components(links, "left", "right").collect()
    assert {r["component"] for r in groups} == {0} and len(groups) == 300


def test_repeated_lines(spark):
    passage = "\n".join(f"line {n} of a passage" for n in range(30))
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\nbeginning\n{passage}"), (3, "alone\nhere"), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(table(spark, rows)).collect()}
    assert [got[i]["text"] for i in (1, 3, 4, 5)] == [rows[0][1], "alone\nhere", None, ""]
    assert got[2]["n_removed"] > 10 and got[2]["text"].startswith("other\nbeginning")
    assert len(got[2]["text"].split("\n")) == 32 - got[2]["n_removed"]


def test_repeated_lines_go_up_to_the_ends_of_a_passage(spark):
    passage = [f"line {n}" for n in range(12)] + ["", "}"]
    rows = [(1, "\n".join(["a", *passage, "b"])), (2, "\n".join(["c", "d", *passage, "", "e"])), (3, "\n".join(passage))]
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "c\nd\n\ne", 3: ""}


def test_single_lines_stay(spark):
    rows = [(1, "Introduction\n\nalpha"), (2, "Introduction\n\nbeta"), (3, "x = 1\n}"), (4, "y = 2\n}"), (5, "}\n}\n---\n"), (6, "}\n}\n---\n")]
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(table(spark, rows)).collect()}
    assert got == dict(rows)


def test_repeated_lines_against_brute_force(spark):
    rng = random.Random(8)
    lines = [f"line {n}" for n in range(400)] + ["", "}", "# é"]
    passages = [rng.choices(lines, k=rng.randint(3, 25)) for _ in range(12)]
    texts = {i: [x for _ in range(rng.randint(1, 3)) for x in rng.choices(lines, k=rng.randint(0, 4)) + rng.choice(passages)]
             for i in range(60)}
    docs = table(spark, [(i, "\n".join(t)) for i, t in texts.items()])
    chunks = sorted((r["doc_id"], r["first"], r["last"]) for r in line_chunks.line_chunks(docs).collect())
    cuts = {i: [c[1:] for c in chunks if c[0] == i] for i in texts}
    for i, own in cuts.items():  # chunks cover their text and hold two lines or more that count
        assert not own or [n for a, b in own for n in range(a, b + 1)] == list(range(len(texts[i])))
        assert all(sum(bool(re.search(r"\w", x)) for x in texts[i][a:b + 1]) > 1 for a, b in own)
    gone, seen = defaultdict(set), {}
    for i, first, last in chunks:
        body = tuple(texts[i][first:last + 1])
        if body not in seen:
            seen[body] = i, first, last
            continue
        kept_id, kept_first, kept_last = seen[body]
        # Lines around go too while they are equal, two chunks far.
        sides = [(cuts[i], cuts[i].index((first, last))), (cuts[kept_id], cuts[kept_id].index((kept_first, kept_last)))]
        up = min(own[n][0] - own[max(n - 2, 0)][0] for own, n in sides)
        down = min(own[min(n + 2, len(own) - 1)][1] - own[n][1] for own, n in sides)
        while up and texts[i][first - 1] == texts[kept_id][kept_first - 1]:
            first, kept_first, up = first - 1, kept_first - 1, up - 1
        while down and texts[i][last + 1] == texts[kept_id][kept_last + 1]:
            last, kept_last, down = last + 1, kept_last + 1, down - 1
        gone[i].update(range(first, last + 1))
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert got == {i: "\n".join(x for n, x in enumerate(t) if n not in gone[i]) for i, t in texts.items()}
    assert sum(map(len, gone.values())) > 300


def test_surrogates_keep_format_and_identity(spark):
    mail, phone, key = "ann.07@mail.example.com", "+1 (777) 555-4324", "AKIA" + "ABCD1234" * 2
    rows = [(1, f"Write to {mail} or {phone}."), (2, f"{mail}: {key}, Mrs. Anna Smith"), (3, None), (4, ""),
            (5, "Mr. Smith, 2024-01-02, 1.5 and 12345 stay clean"), (6, "г-жа Ольга Иванова")]
    docs = table(spark, rows)
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "k").collect()}
    new_mail = re.search(r"[a-z]{3}\.\d\d@example\.(com|net|org)", got[1])[0]
    assert new_mail in got[2] and mail not in got[1] + got[2]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", got[1]) and phone not in got[1]
    assert re.search(r"AKIA[A-Z]{4}\d{4}[A-Z]{4}\d{4}, Mrs\. \w+ \w+$", got[2]) and key not in got[2]
    family = got[2].split()[-1]
    assert got[5] == f"Mr. {family}, 2024-01-02, 1.5 and 12345 stay clean" and family != "Smith"
    assert re.fullmatch(r"г-жа [А-Яа-яё]+ [А-Яа-яё]+", got[6]) and (got[3], got[4]) == (None, "")


def test_surrogates_cover_all_spellings(spark):
    # Credentials, numbers and people are made up for the test.
    rows = [(1, 'TOKEN = "abcDEF123" Password: hunter22 API_KEY=zz99zz99'),
            (2, "555-123-4567, 1-800-555-1234 or 555 123 4567; 0171/1234567, 01 23 45 67 89."),
            (3, "John Smith came. Mr. John Smith sat; John Smith said: Smith's, not Smithson's or John."),
            (4, "John Smith has no title here; 2024-01-02, 01-2024 and 100-2000 stay")]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    assert re.fullmatch(r'TOKEN = "[a-z]{3}[A-Z]{3}\d{3}" Password: [a-z]{6}\d\d API_KEY=[a-z]{2}\d\d[a-z]{2}\d\d', got[1])
    assert not re.search("abcDEF123|hunter22|zz99zz99", got[1])
    assert not re.search("555-123-4567|800-555-1234|555 123 4567|0171/1234567|01 23 45 67 89", got[2])
    given, family = re.search(r"Mr\. (\w+) (\w+) sat", got[3]).groups()
    assert given != "John" and family != "Smith"
    assert got[3] == (f"{given} {family} came. Mr. {given} {family} sat; {given} {family} said: "
                      f"{family}'s, not Smithson's or {given}.")
    assert got[4] == rows[3][1]


def test_surrogates_stay_distinct(spark):
    # 700 of the 1,000 values that this format has per domain: many draws collide.
    rows = [(i, f"to .{i:03d}@mail.example.com") for i in range(700)]
    out = surrogates.replace_personal_data(table(spark, rows), "k").select("text").distinct().count()
    assert out == 700


def test_every_original_finds_a_surrogate(spark):
    # Secrets and addresses are made up for the test. Each format has fewer values than originals, or none.
    rows = [(i, f"a@x{i}.com") for i in range(100)]                                # 78 values: one letter, three domains
    rows += [(200 + i, f"secret=-----{i}") for i in range(10)]                     # ten values, all of them originals
    rows += [(300, "Password: ********"), (301, 'Password: "!?!?!?"'), (302, "Password: ünïcödé"), (303, "Пароль token: пароль")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, _moved long")
    result = surrogates.replace_personal_data(docs, "k")
    got = {r["doc_id"]: r["text"] for r in result.collect()}
    assert result.columns == docs.columns and len({got[i] for i in range(100)}) == 100
    assert len({got[200 + i] for i in range(10)} - {t for _, t in rows}) == 10
    assert (got[300], got[301]) == ("Password: ********", 'Password: "******"')
    assert re.fullmatch("Password: [a-z]{7}", got[302]) and re.fullmatch("Пароль token: [а-яё]{6}", got[303])
    assert got[302] != rows[-2][1] and got[303] != rows[-1][1]


def test_a_full_range_of_ip_addresses_is_left(spark):
    taken = spark.createDataFrame([("1.2.3.4",)], "entity string")
    first, second, fourth = (taken.select(surrogates.surrogate(F.col("entity"), "k", F.lit(n))).head()[0] for n in (0, 1, 3))
    assert first.startswith("10.") and not second.startswith("10.")
    assert re.fullmatch(r"\d+\.\d+\.\d+\.\d{3,5}", fourth)  # two digits more than an address has


def test_a_family_name_keeps_one_surrogate(spark):
    # More given names than a draw has to offer; the people are made up for the test.
    given = [a + b for a in ("Jo", "Ka", "Li", "Mo", "Ta", "Ru") for b in ("ran", "bel", "dim", "fos", "gul", "wen", "zik")]
    rows = [(i, f"{'Mr.' if i % 2 else 'Herr'} {name} Smith") for i, name in enumerate(given)]
    rows += [(100, "Mr. Smith"), (101, "Mrs. Smith"), (102, f"Mr. {given[0]} Smith")]
    got = {r["doc_id"]: r["text"].split(" ") for r in
           surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    assert len({words[-1] for words in got.values()}) == 1 and got[100][-1] != "Smith"
    assert len({got[i][1] for i in range(len(given))}) == len(given)
    assert got[102][1:] == got[0][1:]


def test_toxicity_finds_held_out_words_in_context(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = rng.choices(words, k=60) + ([rng.choice(["Vile!", "nasty,", "hateful"])] * 2 if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs, known = table(spark, rows), spark.createDataFrame(labels + [(2000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    scored = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out()).collect()
    judged = [(r["toxic"], r["doc_id"] % 3 == 0) for r in scored if r["held_out"] and r["doc_id"] < 600]
    assert sum(a == b for a, b in judged) >= 0.95 * len(judged)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 602


@pytest.mark.parametrize("operator", [
    exact_copies.find_exact_copies, near_copies.find_near_copies, line_chunks.remove_repeated_chunks,
    repeated_passages.remove_repeated_passages, lambda d: surrogates.replace_personal_data(d, "k")])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(table(spark, [(1, "x")]).limit(0)).count() == 0
