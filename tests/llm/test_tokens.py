"""Token ids against the tokenizers library, and packed and written ids
against the texts they come from."""

import os
import zlib

import numpy as np
import pytest
from corpora import documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankweave.llm import bpe, token_files
from rankweave.llm.packing import packed

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library_ids(name, text):
    tokenizer = library_ids.__dict__.setdefault(name, Tokenizer.from_file(bpe.tokenizer_file(name)))
    return tokenizer.encode(text, add_special_tokens=False).ids


def own_ids(name, text):
    file = bpe.read_vocabulary(bpe.tokenizer_file(name))
    ids = bpe.vocabulary(file).encode(text)
    assert bpe.vocabulary(file, bpe.LibraryVocabulary).encode(text) == ids
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=100, deadline=None)
@given(text=st.one_of(
    st.text(), st.text("aB é's\n\t 1½２Σς ́İ\x1c\x85　,.!<|endoftext|>", max_size=60),
    st.lists(st.sampled_from(["don't", " the", "  ", "\n", "<|endoftext|>", "İΣ", "ing", "…", "10²"])).map("".join),
))
def test_ids_equal_the_library(name, text):
    assert own_ids(name, text) == library_ids(name, text)


@pytest.mark.parametrize("name", FILES)
def test_long_words_equal_the_library(name):
    for text in ("ab" * 5000, "thering" * 300 + " x", "é" * 3000, "=" * 999 + " " * 999):
        assert own_ids(name, text) == library_ids(name, text)


def test_encode_and_decode(odd, empty):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = bpe.encoded(odd, path).collect()
    assert len(rows) == odd.count() and all(r.decoded == texts[r.doc_id] for r in rows)
    assert bpe.encoded(empty, path).count() == 0
    broken = bpe.vocabulary(bpe.read_vocabulary(path)).decode(np.array(library_ids("byte_bpe_50k.json", "é")[:1] + [220, 255]))
    assert broken.decode()


def check_packing(df, length, window):
    rows = packed(df, bpe.tokenizer_file("byte_bpe_50k.json"), length, window).collect()
    want = sorted(library_ids("byte_bpe_50k.json", r.text or "") + [0] for r in df.collect())
    sequences, docs = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.offset == len(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id] += ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(sequences[i]) == length for i in range(len(sequences) - 1))
    assert sum(map(len, want)) == sum(map(len, sequences.values()))
    for r in sorted(rows, key=lambda r: r.start):
        docs.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    if len({r.doc_id for r in df.collect()}) == len(want):
        whole = []
        for pieces in docs.values():
            assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
            whole.append(np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist())
        assert sorted(whole) == want
    return rows


def test_packing(spark, odd, empty):
    check_packing(odd, 64, 4)
    docs = documents(spark)
    rows = check_packing(docs, 64, 16)
    source = {r.doc_id: r.source for r in docs.collect()}
    total = sum(r.length for r in rows)
    share = sum(r.length for r in rows if source[r.doc_id] == "a") / total
    for window in range(total // 1024):
        part = [r for r in rows if r.sequence_id // 16 == window]
        assert abs(sum(r.length for r in part if source[r.doc_id] == "a") - share * 1024) <= 3 * 64
    assert packed(empty, bpe.tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_token_files(spark, odd, empty, scratch):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    for df in (documents(spark), odd):
        folder = scratch("tokens")
        token_files.write_tokens(df, folder, path, end_id=2)
        got = sorted(tuple(r) for r in token_files.token_spans(token_files.read_tokens(spark, folder)).collect() if r.doc_id)
        docs = sorted(((r.doc_id or 0, r.text or "") for r in df.collect()))
        want, start = [], 0
        for doc, text in docs:
            ids = np.array(library_ids("word_bpe_49k.json", text) + [2], "<u4")
            if doc:
                want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert got == want
    assert token_files.read_tokens(spark, folder).where("doc_id = 9").count() == 1
    assert any(name.endswith(".orc") for name in os.listdir(folder.removeprefix("file:")))
    folder = scratch("tokens")
    token_files.write_tokens(empty, folder, path, end_id=2)
    assert token_files.token_spans(token_files.read_tokens(spark, folder)).count() == 0
