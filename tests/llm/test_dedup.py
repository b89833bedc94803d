import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import chunks, exact, simhash
from tillroll.llm.components import components

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_groups(make_docs, odd_rows):
    rows = odd_rows + [(50, "one  two three fourfive"), (51, "onetwothreefourfive "), (None, None)]
    groups = defaultdict(list)
    for number, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), number is None, number or 0))
    found = exact.duplicate_groups(make_docs(rows)).collect()
    assert len(found) == len(rows)
    expected = {}
    for key, members in groups.items():
        first = min(members)
        for _, missing, number in members:
            expected[None if missing else number, key and True] = (None if first[1] else first[2], len(members))
    texts = defaultdict(set)
    for number, text in rows:
        texts[number].add(bool(SPACE.sub("", text or "")) or "")
    for r in found:
        assert any((r.keep_id, r.group_size) == expected[r.id, filled] for filled in texts[r.id])


def test_weak_digest_still_compares_texts(make_docs):
    rows = [(1, "a b"), (2, "ab"), (3, "c"), (4, "d"), (5, "c")]
    found = exact.duplicate_groups(make_docs(rows), digest=lambda text: F.lit("same")).collect()
    assert {(r.id, r.keep_id, r.group_size) for r in found} == {(1, 1, 2), (2, 1, 2), (3, 3, 2), (5, 3, 2), (4, 4, 1)}


def test_exact_leaves_one_row_of_each_text(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [SPACE.sub("", r.text or "") for r in kept.collect()]
    assert sorted(texts) == sorted({SPACE.sub("", t or "") for _, t in odd_rows})
    assert exact.drop_duplicates(make_docs([])).count() == 0


def test_rows_without_an_own_id_stay_unless_their_text_is_a_copy(make_docs):
    rng = random.Random(7)
    a, b, c, d, e, f = (sentence(rng, 60) for _ in range(6))
    sets = {
        "one is a copy": ([(1, a), (None, a), (None, b), (None, c), (None, c)], [(1, a), (None, b), (None, c)]),
        "none is a copy": ([(None, a), (None, b), (None, c)], [(None, a), (None, b), (None, c)]),
        "missing texts": ([(None, None), (None, ""), (None, a)], [(None, None), (None, a)]),
        "shared ids": ([(5, d), (5, e), (3, d), (5, f), (5, f)], [(3, d), (5, e), (5, f)]),
    }
    for name, (rows, expected) in sets.items():
        for drop in (exact.drop_duplicates, simhash.drop_near_duplicates):
            kept = [(r.doc_id, r.text) for r in drop(make_docs(rows)).collect()]
            assert Counter(kept) == Counter(expected), (name, drop.__name__)


def plain_fingerprint(text, size=3):
    words = [w for w in SPACE.split((text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest index reachable over links of two bits or fewer."""
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j in range(i):
                if (a ^ marks[j]).bit_count() <= 2 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprints(make_docs, odd_rows):
    found = simhash.fingerprints(make_docs(odd_rows)).collect()
    assert sorted(r.fingerprint % 2**64 for r in found) == sorted(plain_fingerprint(t) for _, t in odd_rows)


def test_golay_code_is_perfect():
    table = simhash.near_errors()
    weights = np.bitwise_count(table)
    assert (simhash.remainder(table) == np.arange(2048)[:, None]).all()
    assert (weights[:, 0] <= 3).all() and ((weights == 4).sum(axis=1) == np.where(weights[:, 0] == 3, 5, 0)).all()


def test_close_fingerprints_share_keys():
    rng = np.random.default_rng(3)
    marks = rng.integers(-(2**63), 2**63 - 1, 400)
    other = marks.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, i % 3, replace=False):
            other[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    probes, homes = defaultdict(set), defaultdict(set)
    for row, key, _ in zip(*simhash.keys(marks)):
        probes[row].add(key)
    for row, key, home in zip(*simhash.keys(other)):
        if home:
            homes[row].add(key)
    assert all(probes[i] & homes[i] for i in range(len(marks)))


def linked(spark, marks):
    rows = spark.createDataFrame([(m - 2**64 if m >= 2**63 else m,) for m in marks], "fingerprint long")
    pairs = simhash.close_pairs(rows)
    assert pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).isEmpty()
    return {r.node % 2**64: r.component % 2**64 for r in components(pairs).collect()}


def test_links_join_exactly_the_close_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for mark in list(marks)[:20]:  # chains of small steps
        for _ in range(8):
            mark ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            marks.add(mark)
    signed = sorted(marks, key=lambda m: m - 2**64 if m >= 2**63 else m)
    label = plain_groups(signed)
    expected = {m: signed[label[i]] for i, m in enumerate(signed) if label[i] != i}
    assert linked(spark, signed) == expected
    monkeypatch.setattr(simhash, "DENSE_KEY", 1)
    assert linked(spark, signed) == expected


def test_near_duplicates(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    rows = sorted(odd_rows, key=lambda r: (r[0] is None, r[0] or 0))
    label = plain_groups([plain_fingerprint(t) for _, t in rows])
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(r.component_id for r in found) == sorted(rows[i][0] for i in label)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {rows[i][0] for i in label}
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0


def test_components_of_a_long_path(spark):
    numbers = list(range(200))
    random.Random(1).shuffle(numbers)
    links = spark.createDataFrame([*zip(numbers, numbers[1:]), (500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{n: 0 for n in range(1, 200)}, 501: 500}


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def test_repeated_passages_are_cut_from_later_documents(make_docs):
    rng = random.Random(11)
    passages = [sentence(rng, 55) for _ in range(30)]
    own = {i: (sentence(rng, 40), sentence(rng, 40)) for i in range(90)}
    rows = [(i, f"{a} {passages[i % 30]} {b}") for i, (a, b) in own.items()] + [(900, sentence(rng, 300)), (901, None), (902, ""), (None, passages[0])]
    docs = make_docs(rows)
    found = chunks.repeated_passages(docs).collect()
    assert {r.id for r in found} == {*range(30, 90), None}
    assert all((r.id or 0) % 30 in r.first_ids and {i % 30 for i in r.first_ids} == {(r.id or 0) % 30} for r in found)
    after = {r.doc_id: r.text for r in chunks.drop_repeated_passages(docs).collect()}
    assert len(after) == len(rows)
    for number, text in rows:
        if number in range(30, 90):
            before, behind = own[number]
            assert after[number].startswith(before) and after[number].endswith(behind)
            assert passages[number % 30] not in after[number] and len(after[number]) < len(text) - 100
        elif number is None:  # but for the edges, nothing is its own
            assert len(after[number]) < len(text) - 100
        else:
            assert after[number] == text


def test_passages_of_rows_without_an_id_are_cut_from_all_but_one(make_docs):
    rng = random.Random(19)
    passage, own = sentence(rng, 60), [sentence(rng, 30) for _ in range(4)]
    rows = [(None, f"{part} {passage}") for part in own]
    kept = [r.text for r in chunks.drop_repeated_passages(make_docs(rows)).collect()]
    assert sum(passage in text for text in kept) == 1 and all(any(text.startswith(part) for text in kept) for part in own)


def test_passages_repeated_within_one_document_are_cut(make_docs):
    rng = random.Random(17)
    passage, parts = sentence(rng, 60), [sentence(rng, 20) for _ in range(4)]
    text = f" {passage} ".join(parts)
    docs = make_docs([(1, text), (2, sentence(rng, 100))])
    assert {(r.id, *r.first_ids) for r in chunks.repeated_passages(docs).collect()} == {(1, 1)}
    after = {r.doc_id: r.text for r in chunks.drop_repeated_passages(docs).collect()}[1]
    assert after.count(passage) == 1 and after.startswith(f"{parts[0]} {passage} ") and all(part in after for part in parts)


def test_passages_are_cut_only_from_the_text_that_holds_them(make_docs):
    rng = random.Random(13)
    passage, other = sentence(rng, 60), sentence(rng, 200)
    rows = [(1, passage), (2, f"{sentence(rng, 20)} {passage}"), (2, other)]
    after = [r.text for r in chunks.drop_repeated_passages(make_docs(rows)).collect()]
    assert len(after) == 3 and other in after and sum(passage in text for text in after) == 1


def test_chunks_resist_insertions():
    rng = random.Random(2)
    text = sentence(rng, 3000).encode()
    cut = lambda data: {data[a:b] for begin in [chunks.beginnings(np.frombuffer(data, np.uint8)).tolist()] for a, b in zip(begin, begin[1:] + [len(data)])}
    first, shifted = cut(text), cut(b"inserted " + text)
    assert max(map(len, first)) <= 2 * chunks.NEIGHBOURS and len(first - shifted) <= 3


def test_chunks_of_odd_texts(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    parts = chunks.chunks(docs).where("id IS NOT NULL AND id <> 4").collect()
    for number, text in odd_rows:
        if number not in (None, 4):
            own = sorted((r.start, r.stop) for r in parts if r.id == number)
            size = len((text or "").encode())
            assert [0, *(b for _, b in own)] == [*(a for a, _ in own), size]
            for a, _ in own:  # never inside a character
                (text or "").encode()[a:].decode()
    assert chunks.drop_repeated_passages(make_docs([])).count() == 0
    assert chunks.drop_repeated_passages(docs).columns == docs.columns
