"""Counting the tokens of whole texts without keeping any token.

An Arrow function encodes texts in batches of about equal bytes and returns
lengths only. Long texts are split at spaces between two words, where the
tokenizer joins nothing, so that one long text neither fills memory nor
holds up its batch; the parts' lengths add up to the text's.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from jobwatch.llm.batches import by_size, safe_parts, slices

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def token_counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts by the library for ``path``.

    The second value says whether a part loses its leading space: a piece
    model (.model) puts one before every text itself; a .json file doesn't.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], True
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], False


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 4096, batch_bytes: int = 500_000, part_chars: int = 20_000) -> DataFrame:
    """Token count of every text of ``docs`` (doc_id, text), and whether it exceeds ``limit``.

    ``tokenizer`` is the path of a tokenizer file every executor can read.
    Texts are encoded ``batch_bytes`` at a time, longer ones in parts of
    about ``part_chars`` characters. Counts leave out begin, end and other
    added tokens. A null or empty text has no bytes and no tokens; an empty
    table gives no rows; repeated rows and null ids are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, drops_space = token_counter(tokenizer)
        for batch, texts in slices(batches, "text", 4_000_000):
            parts = [(k, t[a + (drops_space and a > 0) : b]) for k, t in enumerate(texts) for a, b in safe_parts(t, part_chars)]
            totals = [0] * len(texts)
            for held in by_size(parts, [len(p.encode()) for _, p in parts], batch_bytes):
                for (k, _), n in zip(held, lengths([p for _, p in held]), strict=True):
                    totals[k] += n
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array(totals, pa.int64()),
                    "over_limit": pa.array([n > limit for n in totals]),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(count, SCHEMA)
