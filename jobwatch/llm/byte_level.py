"""Token ids of whole texts from a byte-level BPE tokenizer file (JSON).

The file's vocabulary is loaded into the faster of the two installed BPE
libraries. That gives the same ids when the file ranks its merges by token
id, which is checked. Texts that hold the string of a special token are left
to the file's own library, which turns the string into that token.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

from jobwatch.llm.batches import safe_parts

#: How byte-level tokenizers split a text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Characters encoded at a time, to bound memory.
PART = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such files: itself if printable, else from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, letters = model["vocab"], byte_letters()
        merged = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} doesn't rank its merges by token id")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        ranks = {bytes(letters[c] for c in token): k for token, k in vocab.items() if token not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = [text] if len(text) <= PART else [text[a:b] for a, b in safe_parts(text, PART)]
        return b"".join(self.fast.encode_to_numpy(x, disallowed_special=()).astype("<u4").tobytes() for x in parts)
