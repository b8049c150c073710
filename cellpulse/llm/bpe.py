"""Merging bytes into tokens by a tokenizer file's own ranks, many times faster than the general encoder."""

from __future__ import annotations

import json
import os

import regex

WORD_END = "</w>"
#: From here on, Unicode versions and libraries disagree on letters, digits and lower case.
DISPUTED = regex.compile("[Ͱ-\U0010ffff]")


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def special_strings(path: str) -> list[str]:
    """Strings that the tokenizer takes as one token wherever a text holds them."""
    with open(path, encoding="utf-8") as file:
        return [token["content"] for token in json.load(file)["added_tokens"]]


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merger(path: str, pieces: str):
    """An encoder of the vocabulary at ``path`` for texts cut into pre-tokens by the pattern ``pieces``.

    Vocabularies that mark word ends want each pre-token followed by a line
    feed, which then stands for the mark.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    to_byte, ranks = _printable_bytes(), {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            ends = token.endswith(WORD_END) and content["model"]["end_of_word_suffix"] == WORD_END
            body = token.removesuffix(WORD_END) if ends else token
            ranks[bytes(to_byte[c] for c in body) + b"\n" * ends] = rank
    return tiktoken.Encoding("ranks", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})
