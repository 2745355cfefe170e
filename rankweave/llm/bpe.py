"""Byte-pair encoding and decoding with a published vocabulary file.

A word starts as one part per byte.  Two arrays describe it: its parts, and
the rank of each neighbouring pair.  The smallest rank is found by a scan,
its boundary is deleted, and the two ranks beside it are refreshed.  Words are
short, so scanning a few numbers in place is cheaper than keeping a queue in
order; only very long words get a queue.

Text is split into words exactly as the tokenizers library does with the same
file, and the ids are the same.  Each Python worker remembers the words it has
encoded.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankweave.llm.batches import map_batches, table, type_of

#: The split of byte-level vocabularies that name no pattern of their own.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space.  A text may be cut before a run of it.
WHITE = " \t\n\x0b\x0c\r\x85\xa0  -     　"
#: Up to here all versions of Unicode agree on letters and digits.  Beyond it
#: the library splits words itself, which is slower.
LATIN = "\u024f"
#: Marks that are words of their own after letters.
PLAIN_MARKS = tuple(".,;:!?")
NO_PAIR = 1 << 60
LONG_WORD = 200
#: Stretches of text in each of the two generations that a worker remembers.
REMEMBERED = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if
    it is printable, else the next free one from U+0100 on."""
    spare = iter(range(256, 512))
    return [chr(b) if chr(b).isprintable() and b != 32 else chr(next(spare)) for b in range(256)]


class Vocabulary(dict):
    """Encoder of one vocabulary file, and a memory of stretches of text with
    their ids as little-endian 32-bit numbers."""

    def __init__(self, file: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = json.loads(file)
        model = spec["model"]
        if model["type"] != "BPE" or any(
            model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        ids, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.first = [ids[c] for c in characters]
        self.last = [ids[c + ending] for c in characters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        cut = len(ending)
        self.ranks = {ids[a] << 20 | ids[b]: rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.merged = [ids[(a[:-cut] if cut and a.endswith(ending) else a) + b] for a, b in pairs]
        self.byte = byte = {c: b for b, c in enumerate(characters)}
        self.size = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            if all(c in byte for c in token):
                self.bytes[i] = bytes(byte[c] for c in token)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.added.items():
            self.bytes[i] = token.encode()
        self.find_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        library = Tokenizer.from_str(file)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        latin = [chr(c) for c in range(ord(LATIN) + 1) if not chr(c).isspace()]
        self.only_lowers = bool(self.normalizer) and all(self.normalizer.normalize_str(c) == c.lower() for c in latin)
        self.find_words = regex.compile(split_pattern(spec["pre_tokenizer"])).findall
        self.find_stretches = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            found = array("I", self.encode_stretch(self.normalized(stretch))).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[stretch] = found
        return found

    def normalized(self, stretch: str) -> str:
        if not self.normalizer:
            return stretch
        if self.only_lowers and (stretch.isascii() or max(stretch) <= LATIN) and stretch.lstrip() == stretch.removeprefix(" "):
            return stretch.lower()
        return self.normalizer.normalize_str(stretch)

    def encode_stretch(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in self.words(text):
            ids += self.encode_word(word)
        return ids

    def words(self, text: str) -> list[bytes]:
        if text.isascii() or max(text) <= LATIN:
            return [word.encode() for word in self.find_words(text)]
        return [bytes(map(self.byte.__getitem__, word)) for word, _ in self.splitter.pre_tokenize_str(text)]

    def encode_word(self, word: bytes) -> list[int]:
        parts = [self.first[b] for b in word]
        parts[-1] = self.last[word[-1]]
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(a << 20 | b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_PAIR:
                break
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 20 | parts[i], NO_PAIR)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 20 | parts[i + 1], NO_PAIR)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, from a queue of pairs."""
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        end = len(parts)
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                a, b = parts[i], parts[after[i]]
                rank = self.ranks.get(a << 20 | b)
                if rank is not None:
                    heapq.heappush(queue, (rank, i, a, b))

        for i in range(end - 1):
            offer(i)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j >= end or parts[j] != b:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  Added tokens that stand in it get their own
        ids."""
        parts, at = [], 0
        for found in self.find_added.finditer(text):
            parts += map(self.__getitem__, self.find_stretches(text[at : found.start()]))
            parts.append(np.array([self.added[found[0]]], "<u4").tobytes())
            at = found.end()
        parts += map(self.__getitem__, self.find_stretches(text[at:] if at else text))
        return b"".join(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of the ids; broken characters become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").encode()


class LibraryVocabulary(Vocabulary):
    """The same ids with the merges done by the tiktoken library, for jobs
    that only need ids.  It ranks byte strings by id, so the mark for the end
    of a word becomes a zero byte; words that hold one are merged here."""

    def __init__(self, file: str) -> None:
        super().__init__(file)
        ranks = {token: i for i, token in enumerate(self.bytes) if token and i not in self.added.values()}
        self.marked = self.first != self.last
        if self.marked:
            ending = json.loads(file)["model"]["end_of_word_suffix"]
            vocab = json.loads(file)["model"]["vocab"]
            ranks = {
                bytes(map(self.byte.__getitem__, token.removesuffix(ending))) + b"\0" * token.endswith(ending): i
                for token, i in vocab.items() if i not in self.added.values()
            }
        self.library = tiktoken.Encoding("file", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_stretch(self, text: str) -> list[int]:
        if not (text.isascii() or max(text) <= LATIN) or "\0" in text or len(text) > LONG_WORD:
            return super().encode_stretch(text)
        # most stretches are one word, perhaps with a mark after it
        word = text.removeprefix(" ")
        start = word if self.marked else text
        if word.isalpha():
            words = [start]
        elif word[-1:] in PLAIN_MARKS and word[:-1].isalpha():
            words = [start[:-1], start[-1]]
        else:
            words = self.find_words(text)
        ids: list[int] = []
        for word in words:
            ids += self.library.encode_ordinary(word + "\0" if self.marked else word)
        return ids


def split_pattern(split: dict) -> str:
    for step in split.get("pretokenizers", [split]):
        if step["type"] == "Split":
            return step["pattern"]["Regex"]
    return BYTE_LEVEL_SPLIT


@lru_cache(maxsize=4)
def vocabulary(file: str, kind: type[Vocabulary] = Vocabulary) -> Vocabulary:
    """The encoder of this Python worker."""
    return kind(file)


def read_vocabulary(path: str) -> str:
    """The vocabulary file as text, read on the driver and sent with the
    tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the token ids of the whole
    text as little-endian 32-bit numbers, and the text they decode to.  A
    null text is an empty one; repeated rows give repeated results."""
    file = read_vocabulary(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = vocabulary(file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [words.encode(text or "") for text in rows.column(1).to_pylist()]
                yield rows.column(0), ids, pa.array([words.decode(np.frombuffer(i, "<u4")) for i in ids]).cast("string")

    rows = docs.select(id_column, F.col(text_column).cast("string"))
    return map_batches(rows, f"doc_id {type_of(docs, id_column)}, ids binary, decoded string", encode)


def document_encodings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the decoded text."""
    return encoded(table(spark, folder, "documents"), path or tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR
    names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
