"""Token counts of whole texts without building the tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
bytes within each.  Most pre-tokens are vocabulary entries that the merges
build as a single token.  Which entries these are is proved once, by encoding
every entry alone; such pre-tokens count one each, and only the rest are merged.
"""

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import DISPUTED, load_tokenizer, merger, special_strings, tokenizer_path
from .words import Memo

#: How byte-level BPE tokenizers of this family cut a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer, one_piece = load_tokenizer(path), regex.compile(PRE_TOKENS)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(
        text for i, (text, e) in enumerate(zip(texts, encoded, strict=True)) if e.ids == [i] and one_piece.fullmatch(text)
    )


class TokenCounter:
    """Counts a text's tokens as the tokenizer at ``path`` gives them."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer, self.cut = load_tokenizer(path), regex.compile(PRE_TOKENS)
        self.special = special_strings(path)
        encoder = merger(path, PRE_TOKENS)
        self.sizes = Sizes(whole, Memo(lambda piece: len(encoder.encode_ordinary(piece))))

    def __call__(self, text: str) -> int:
        if any(s in text for s in self.special) or not text.isascii() and DISPUTED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.sizes.__getitem__, self.cut.findall(text)))


class Sizes(dict):
    """One for each proved string; any other pre-token is merged and remembered for a while."""

    def __init__(self, whole: frozenset[str], merged: Memo):
        super().__init__(dict.fromkeys(whole, 1))
        self.merged = merged

    def __missing__(self, piece: str) -> int:
        return self.merged[piece]


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text).

    ``path`` names a byte-level BPE file; TOKENIZER_DIR's ``byte_bpe_50k.json``
    by default.  No special tokens are added; their strings inside a text count
    as one token each, the tokenizer's default.  A null text counts as empty.
    Repeated rows give a row each.
    """
    path = tokenizer_path(path, "byte_bpe_50k.json")
    whole = whole_tokens(path)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = TokenCounter(path, whole)
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
