"""Packing, token counts and byte pairs against the tokenizer libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from jobwatch.llm.batches import safe_parts
from jobwatch.llm.byte_pairs import WORDS, encode_and_decode, read_ranks
from jobwatch.llm.packing import OpenSequences, pack_documents
from jobwatch.llm.token_counts import count_tokens
from tests.conftest import data_dir
from tests.llm.rows import TEXTS, documents


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def real(spark):
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


def check_packing(docs, capacity: int, places: int = 512) -> list:
    path = file("byte_bpe_50k.json")
    rows = pack_documents(docs, path, capacity, places).collect()
    library = Tokenizer.from_file(path)
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    expected = Counter((i, tuple(library.encode(t, add_special_tokens=False).ids) + (0,)) for i, t in texts)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= capacity
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= capacity
    for (i, ids), copies in expected.items():
        own = sorted(pieces[i], key=lambda r: (r.piece, r.start))
        assert all(r.length == capacity for r in own if r.piece > 0)
        joined = [x for r in own for x in np.frombuffer(r.ids, "<u4")]
        assert joined == [x for x in ids for _ in range(copies)] or len(ids) <= capacity and Counter(joined) == Counter(ids * copies)
    return rows


def test_packed_pieces_hold_every_token_once(spark):
    check_packing(documents(spark), 2048, places=4)


def test_packing_real_texts_leaves_little_room(spark):
    rows = check_packing(real(spark), 2048)
    used, sequences = sum(r.length for r in rows), len({r.sequence_id for r in rows})
    assert sequences <= 1.02 * used / 2048 + 1


def test_best_fit_fills_the_fullest_sequence_that_has_room():
    closed = []
    bins = OpenSequences(10, 2, closed.append)
    for item in (6, 7, 3, 4):
        bins.add(item, item)
    assert closed == [[7, 3], [6, 4]]
    for item in (5, 6, 8):
        bins.add(item, item)
    assert closed[2:] == [[6]]


def test_no_documents_give_no_rows(spark):
    empty = documents(spark, [])
    assert pack_documents(empty, file("byte_bpe_50k.json")).isEmpty()
    assert count_tokens(empty, file("piece_bpe_32k.model")).isEmpty()
    assert encode_and_decode(empty, file("byte_bpe_multi_50k.tiktoken")).isEmpty()


def test_token_counts_equal_the_libraries(spark):
    model, library = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model")), Tokenizer.from_file(file("byte_bpe_50k.json"))
    counts = {"piece_bpe_32k.model": lambda t: len(model.encode(t)), "byte_bpe_50k.json": lambda t: len(library.encode(t, add_special_tokens=False).ids)}
    for docs in (documents(spark), real(spark)):
        texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
        for name, count in counts.items():
            found = Counter(map(tuple, count_tokens(docs, file(name), limit=100, part_chars=500).collect()))
            assert found == Counter((i, len(t.encode()), n := count(t), n > 100) for i, t in texts)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark):
    path = file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=read_ranks(path), special_tokens={})
    repeated = [(20, "ab" * 900), (21, "=" * 999), (22, " " * 900 + "x"), (23, "thein" * 300 + "é" * 500)]
    for docs in (documents(spark, TEXTS + repeated), real(spark)):
        expected = Counter()
        for r in docs.select("doc_id", "text").collect():
            ids = library.encode_ordinary(r.text or "")
            expected[r.doc_id, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((r.text or "").encode()).hexdigest()] += 1
        assert Counter(map(tuple, encode_and_decode(docs, path).collect())) == expected


def test_long_texts_of_other_scripts_are_cut_without_changing_tokens():
    """Made-up words in Russian, Greek, Hebrew, Arabic and Hindi letters."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    byte_level = Tokenizer.from_file(file("byte_bpe_50k.json"))
    for words in ("привет новый мир", "καλη μερα κοσμε", "שלום עולם טוב", "سلام عليكم كتاب", "नमक कलम घर", "größer çà là"):
        text = " ".join([words] * 200)
        parts = [text[a:b] for a, b in safe_parts(text, 300)]
        assert len(parts) > 5 and "".join(parts) == text
        assert sum(len(byte_level.encode(x, add_special_tokens=False).ids) for x in parts) == len(byte_level.encode(text, add_special_tokens=False).ids)
        # This library puts the dropped space in front again.
        assert [i for k, x in enumerate(parts) for i in pieces.encode(x[k > 0 :])] == pieces.encode(text)
