"""A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

The file's vocabulary runs through the ``tiktoken`` encoder, which gives the ids
that the ``tokenizers`` library gives (with ``add_special_tokens=False``, without
truncation or padding) at several times the speed. Special tokens written out in a
text become their own id, as they do there.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: The split of the byte-level pre-tokenizer.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the split pattern would need too much memory for: 1,000 characters or more.
_LONG_GAP = re.compile(r"(?<![{0}])[{0}]{{1000,}}+".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Encode texts to ids and ids back to text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        if spec["pre_tokenizer"].get("add_prefix_space") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE files without a prefix space are supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in spec["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._in_one_piece = tiktoken.Encoding("one piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._special = set(special)
        by_id = {number: token for token, number in ranks.items()}
        by_id |= {number: token.encode() for token, number in special.items()}
        self.token_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_sizes = np.array([len(token) for token in self.token_bytes], np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self._special)
        except ValueError:  # the split pattern can't match a million white-space characters in a row
            return self._encode_around_gaps(text)

    def _encode_around_gaps(self, text: str) -> np.ndarray:
        """Encode long white space by itself: one piece, but for a last character that belongs to the next word."""
        parts, done = [], 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end()
            if end < len(text) and not text.startswith(tuple(self._special), end):
                end -= 1
            parts.append(self._encoding.encode_to_numpy(text[done : gap.start()], allowed_special=self._special))
            parts.append(self._in_one_piece.encode_to_numpy(text[gap.start() : end], disallowed_special=()))
            done = end
        return np.concatenate([*parts, self._encoding.encode_to_numpy(text[done:], allowed_special=self._special)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of a JSON definition, built once per Python process."""
    return ByteTokenizer(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer file, read where the job is started and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")
