"""Documents with the same text, found with compressed radix tries.

Texts are compared without white space.  Each input partition first enters
its texts into a trie of its own, so that a text with thousands of copies
leaves the partition once.  These texts are then dealt out by length and
content hash, where a second trie merges the partitions' findings.  A
terminal node holds the owner of its text: the document that stays.

A trie that outgrows its memory gives up its largest subtree: the texts below
it go to the shuffle, and later copies simply start a new subtree.  On the
merging side the rows are sorted by length and hash, so that each subtree is
complete when its key ends, and waits in Spark's sort files until then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import SPACES, map_batches, table, text_bytes, type_of

#: Bytes of text that one task's trie may hold before it gives up a subtree.
TRIE_BYTES = 64 << 20
ROWS = 2000


class Node:
    """One edge of the trie with what lies below it."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: tuple | None = None
        self.copies = 0


class RadixTrie:
    """Byte strings with their owner (the smallest tuple seen) and the number
    of copies."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def insert(self, text: bytes, owner: tuple, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = Node(text[at:])
                node.children[text[at]] = child
                self.size += len(child.label) + 200
            elif not text.startswith(child.label, at):
                child = self._split(node, child, shared_length(child.label, text, at))
            node, at = child, at + len(child.label)
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies

    def _split(self, parent: Node, child: Node, length: int) -> Node:
        upper = Node(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        parent.children[upper.label[0]] = upper
        self.size += 200
        return upper

    def drain(self, whole: bool = True) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove and yield all texts, or those of the largest subtree."""
        children = self.root.children
        if whole:
            stack = [(b"", self.root)]
            self.root, self.size = Node(b""), 0
        else:
            weights = {first: subtree_size(child) for first, child in children.items()}
            first = max(weights, key=weights.__getitem__)
            self.size -= weights[first]
            stack = [(b"", children.pop(first))]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            if node.owner is not None:
                yield text, node.owner, node.copies
            stack.extend((text, child) for child in node.children.values())


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def subtree_size(node: Node) -> int:
    total, stack = 0, [node]
    while stack:
        node = stack.pop()
        total += len(node.label) + 200
        stack.extend(node.children.values())
    return total


def content_hash(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are equal when they are identical without white space.  The
    document with the most characters stays, then the one with the smallest
    id.  A null text is an empty one, and empty texts are copies of each
    other.  Ids are expected to be distinct: rows that repeat an id count as
    copies and are kept or dropped together.  A null id counts as the largest
    one."""
    id_type = type_of(docs, id_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def digests(batches):
        for b in batches:
            yield b.column(0), [content_hash(t.translate(None, SPACES)) for t in text_bytes(b.column(1))]

    def findings(found):
        texts, owners, copies = zip(*found) if found else ((), (), ())
        return (
            [len(t) for t in texts], [content_hash(t) for t in texts], texts,
            [-o[0] for o in owners], [o[2] for o in owners], copies,
        )

    def enter(batches):
        trie = RadixTrie()
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                text = text or ""
                trie.insert(text.encode().translate(None, SPACES), (-len(text), doc is None, doc))
            while trie.size > TRIE_BYTES:
                yield findings(list(trie.drain(whole=False)))
        yield from in_parts(trie.drain(), findings)

    def merge(batches):
        trie, key = RadixTrie(), None
        done: list = []
        for b in batches:
            columns = [b.column(i).to_pylist() for i in range(b.num_columns)]
            for length, digest, text, chars, doc, copies in zip(*columns):
                if (length, digest) != key:
                    done.extend((key[1], o, n) for _, o, n in trie.drain())
                    key = (length, digest)
                trie.insert(text, (-chars, doc is None, doc), copies)
            yield owners(done)
            done = []
        yield owners([(key[1], o, n) for _, o, n in trie.drain()])

    def owners(done):
        return [d for d, _, _ in done], [o[2] for _, o, _ in done], [n for _, _, n in done]

    found = map_batches(
        rows, f"length bigint, digest binary, content binary, chars bigint, doc_id {id_type}, copies bigint", enter
    )
    dealt = found.repartition("length", "digest").sortWithinPartitions("length", "digest")
    classes = map_batches(dealt, f"digest binary, keep_id {id_type}, group_size bigint", merge)
    return (
        map_batches(rows, f"doc_id {id_type}, digest binary", digests)
        .join(classes, "digest")
        .select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def in_parts(items: Iterator, columns) -> Iterator:
    """``columns`` of the items, a bounded number at a time."""
    part: list = []
    for item in items:
        part.append(item)
        if len(part) == ROWS:
            yield columns(part)
            part = []
    yield columns(part)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, folder, "documents"))
