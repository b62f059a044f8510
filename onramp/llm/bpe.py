"""Byte-level BPE encoding with a public tokenizer file.

The vocabulary comes from a ``tokenizers`` JSON file and is run by ``tiktoken``,
which encodes several times faster and gives the same ids: :func:`load_encoder`
refuses a file for which that would not hold.
"""

from __future__ import annotations

import functools
import json
import os
import re

import tiktoken

# Split pattern of the byte-level vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """The printable characters that stand for bytes in the JSON vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


# The split pattern backtracks over runs of white space, which overflows its stack in runs of
# about a million characters.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


class TextEncoder:
    """Ids of texts, as ``tokenizers`` gives them without adding special tokens.

    A special token that stands in a text is one id.
    """

    def __init__(self, encoding: tiktoken.Encoding, special: dict[str, int]) -> None:
        self._encoding, self._special = encoding, special
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode(self, text: str) -> list[int]:
        if self._cut is None or not any(token in text for token in self._special):
            return self._plain(text)
        ids: list[int] = []
        for part in self._cut.split(text):
            ids += [self._special[part]] if part in self._special else self._plain(part)
        return ids

    def _plain(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        for run in LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
            # The pattern leaves a run's last character to what follows it.
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at:run.start()])
            ids += self._encoding._encode_single_piece(text[run.start():end])
            at = end
        return ids + self._encoding.encode_ordinary(text[at:])


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """Encoder for a byte-level BPE file; one per Python worker."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, symbol = spec["model"], _byte_of_symbol()
    added = spec.get("added_tokens", [])
    special = {t["content"]: t["id"] for t in added}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids) or spec["pre_tokenizer"]["type"] != "ByteLevel" \
            or spec["pre_tokenizer"].get("add_prefix_space") \
            or any(t[flag] for t in added for flag in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{path}: not a byte-level BPE whose ids follow the merge order")
    ranks = {bytes(symbol[c] for c in token): i
             for token, i in model["vocab"].items() if token not in special}
    return TextEncoder(tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}), special)
