"""The hash tree of made-up rows, against one built in plain Python."""

import hashlib
import random

from rankweave.llm.manifest import leaf_digest, manifest


def hashed(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and each one's siblings run by run."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            start = at[i] // 16 * 16
            way.append((nodes[start : start + 16], at[i] - start))
            at[i] //= 16
        nodes = [hashed(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def plain_leaf(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_manifest(spark, odd, empty):
    rng, rows = random.Random(8), []
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 300, "z": 5000, **{f"s{i:03}": 1 for i in range(300)}}
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "naïve Text", "plain", f"T{len(rows)}"])
            rows.append((len(rows) * 7 % 10007, source, text, None if text is None else text.lower()))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, copy string").repartition(6)
    docs = docs.selectExpr("*", "1 AS tree", "2 AS place", "'x' AS digest")
    got = manifest(docs.withColumns({
        "leaf": leaf_digest("doc_id", "source", "text"), "claimed": leaf_digest("doc_id", "source", "copy"),
    })).collect()

    groups = {}
    for doc, source, text, copy in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append((doc, plain_leaf(doc, source, text), plain_leaf(doc, source, copy)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf, _ in groups[s]]) for s in order}
    root, upper = climb([trees[s][0] for s in order])
    want = {}
    for s, above in zip(order, upper):
        for (doc, leaf, claimed), way in zip(groups[s], trees[s][1]):
            siblings, node = [], claimed
            for run, slot in way + above:
                siblings += run[:slot] + run[slot + 1 :]
                node = hashed(*run[:slot], node, *run[slot + 1 :])
            want[doc] = (doc, leaf, trees[s][0], root, hashed(*siblings), node, leaf == claimed)
    assert {r.doc_id: tuple(r) for r in got} == want and len(got) == len(want)

    leaves = {"leaf": leaf_digest("doc_id", "text"), "claimed": leaf_digest("doc_id", "text")}
    again = manifest(odd.withColumns(leaves)).collect()
    assert len(again) == odd.count() and all(r.verified for r in again)
    assert manifest(empty.withColumns(leaves)).count() == 0
