"""Tokenizer files: where they lie and what byte-level ones have in common."""

from __future__ import annotations

import os

import regex

#: How byte-level BPE vocabularies split a text before merging.
BYTE_LEVEL_PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def default_vocabulary(folder: str | None = None) -> str:
    """The path of the byte-level BPE vocabulary of 50,257 ids in ``folder``,
    or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_vocabulary(folder: str | None = None) -> str:
    """The path of the sentencepiece model of 32,000 ids in ``folder``, or else
    in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary_bytes(path: str) -> bytes:
    """A binary tokenizer file, read once where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


def vocabulary_text(path: str) -> str:
    """A tokenizer file's JSON text, read once where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]
