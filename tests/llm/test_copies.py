"""Exact and near copies and repeated passages, against brute force."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from rankweave.llm import exact_copies as exact
from rankweave.llm import repeated_passages
from rankweave.llm.near_copies import near_copies
from rankweave.llm.repeated_passages import without_repeats
from corpora import documents


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def check_exact(df):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[plain(text)].append((-len(text or ""), doc is None, doc))
    want = Counter((d, min(g)[2], len(g), d == min(g)[2]) for g in groups.values() for _, _, d in g)
    got = exact.exact_copies(df).collect()
    assert Counter(tuple(r)[:4] for r in got) == want
    assert all(len(r.text_sha256) == 64 for r in got)


def test_exact_copies(spark, odd, empty):
    check_exact(odd)
    check_exact(documents(spark))
    assert exact.exact_copies(empty).count() == 0


def test_exact_copies_with_colliding_hashes_and_small_tries():
    trie = exact.RadixTrie()
    rng = random.Random(1)
    want = defaultdict(list)
    for i in range(3000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12)))
        want[text].append((i,))
        trie.insert(text, (i,))
    found = list(trie.drain(whole=False)) + list(trie.drain(whole=False)) + list(trie.drain())
    assert {t: (o, n) for t, o, n in found} == {t: (min(o), len(o)) for t, o in want.items()}
    assert trie.size == 0 and not list(trie.drain())


def simhash(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_near(df, distance):
    rows = [(r.doc_id, simhash(r.text)) for r in df.select("doc_id", "text").collect()]
    prints = sorted({p for _, p in rows})
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= distance:
                parent[root(a)] = root(b)
    least = {}
    for doc, p in rows:
        if doc is not None:
            least[root(p)] = min(doc, least.get(root(p), doc))
    want = Counter((d, f"{p:016x}", least.get(root(p))) for d, p in rows)
    assert Counter(tuple(r) for r in near_copies(df, distance=distance).collect()) == want


def test_near_copies(spark, odd, empty):
    check_near(odd, 3)
    assert near_copies(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_at_every_distance(spark, distance, monkeypatch):
    """Made-up fingerprints around a few centres, up to six bits away."""
    from rankweave.llm import components, near_copies as near

    rng = random.Random(distance)
    bits = set()
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(12):
            value = centre
            for bit in rng.sample(range(64) if rng.random() < 0.5 else range(16, 32), rng.randint(0, 4)):
                value ^= 1 << bit
            bits.add(value - (1 << 64) if value >> 63 else value)
    nodes = spark.createDataFrame([(b,) for b in bits], "bits bigint").repartition(4)
    found = {r.node: r.root for r in components.components(near.near_links(nodes, distance)).collect()}
    got = defaultdict(set)
    for b in bits:
        got[found.get(b, b)].add(b)
    want, left = set(), set(bits)
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {b for b in left if any(((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance for a in edge)}
            left -= edge
        want.add(frozenset(group))
    assert {frozenset(g) for g in got.values()} == want


def check_passages(df, window):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.select("doc_id", "text").collect()]
    seen = Counter(tuple(w[i : i + window]) for _, w in rows for i in range(len(w) - window + 1))
    want = Counter()
    for doc, words in rows:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        want[doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    assert Counter(tuple(r) for r in without_repeats(df, window=window).drop("others").collect()) == want


def test_repeated_passages(spark, odd, empty):
    check_passages(odd, 5)
    check_passages(documents(spark), 35)
    check_passages(documents(spark), 6)
    assert without_repeats(empty).count() == 0


def test_what_stays_keeps_its_spacing(spark):
    df = spark.createDataFrame([(1, "a b\nc  d e f"), (2, "x\n\nb c d y"), (3, " z\t")], "doc_id int, text string")
    got = {r.doc_id: r.kept_text for r in without_repeats(df, window=3, own_spacing=True).collect()}
    assert got == {1: "a e f", 2: "x\n\ny", 3: " z\t"}


def test_batches_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 1 << 16)
    sizes = [10, 0, 3000, 70_000, 17, 16, 5000, 200] * 40
    rows = [(i, "x" * n if i else None) for i, n in enumerate(sizes)]
    df = spark.createDataFrame(rows, "row long, text string").coalesce(1)
    batches = df.withColumn("batch", repeated_passages.batch_of("row", "text")).groupBy("batch").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")
    ).collect()
    assert all((b.bytes or 0) <= 1 << 16 or b.rows == 1 for b in batches) and sum(b.rows for b in batches) == len(rows)


def test_memory_of_a_batch():
    """Looking for repeats takes little memory beside the words' own hashes."""
    texts = [b" ".join(b"%d" % (i * 1000 + k) for k in range(1000)) for i in range(200)]
    tracemalloc.start()
    batch = repeated_passages.Batch(texts)
    at, hashes = batch.windows(18)
    sent = list(repeated_passages.packed(hashes, batch.place[at] % 18 == 0, 8, True))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sent and most < 85 * len(batch.words)
