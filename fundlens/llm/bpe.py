"""Byte-level BPE: encoding by dynamic programming over byte prefixes, and decoding."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_BYTES = 64 << 20  # for the encodings of frequent words, per Python process
WORD_BYTES = 200  # what a cached word takes at most, its text and the dictionary's own share included
PAIRS = 200_000  # cached answers on neighbouring tokens


class PrefixEncoder:
    """Encodes bytes by the unique valid last token of each prefix.

    A token sequence is the BPE encoding exactly when every neighbouring pair
    in it encodes to itself. So the encoding of a prefix is its last token plus
    the encoding of the shorter prefix before that token, and a list of last
    tokens describes the encodings of all prefixes at once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, ...]] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN)

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """Encoding of a short string by the merge rule itself, stopping once `until` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _split(self, token: int) -> tuple[int, ...]:
        """The two tokens whose merge made a token; the token alone if it is a single byte."""
        found = self.halves.get(token)
        if found is None:
            found = self.halves[token] = tuple(self.merge(self.tokens[token], until=2))
        return found

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether the merge rule never joins two neighbours across their border.

        Undoes the merges on both sides, latest first. At each step the parts that touch the border must
        not form a token that ranks before the merge just undone; of equal ranks the left one goes first.
        """
        before = len(self.ranks)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            undone = max(left, right)
            parts = self._split(undone)
            if len(parts) == 1:
                return True
            if left > right:
                left, before = parts[1], undone
            else:
                right, before = parts[0], undone + 1

    def _fits(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stays_apart(left, right)
        return known

    def extend(self, data: bytes, last: list[int], start: int) -> list[int]:
        """Last tokens of all prefixes of `data`, keeping those of its first `start` bytes.

        Appending to a text or changing its end therefore costs only the bytes after `start`.
        """
        last = last[:start + 1] or [-1]
        rank, fits, longest = self.ranks.get, self._fits, self.longest
        for end in range(len(last), len(data) + 1):
            for begin in range(max(0, end - longest), end):
                token = rank(data[begin:end])
                if token is not None and fits(last[begin], token):
                    last.append(token)
                    break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The encoding that a list of last tokens describes."""
        ids, end = [], len(last) - 1
        while end > 0:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Encoding of a text, each match of the split pattern separately."""
        parts: list[bytes] = []
        words = self.words
        for word in self.split.findall(text):
            found = words.get(word)
            if found is None:
                data = word.encode()
                whole = self.ranks.get(data)
                ids = [whole] if whole is not None else self.read(self.extend(data, [], 0))
                found = np.array(ids, np.uint32).tobytes()
                if len(data) <= 16:
                    if len(words) * WORD_BYTES >= CACHE_BYTES:
                        words.clear()
                    words[word] = found
            parts.append(found)
        return np.frombuffer(b"".join(parts), np.uint32).tolist()

    def decode(self, ids) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> PrefixEncoder:
    """The encoder of a rank file, loaded once per Python process."""
    with open(rank_file, "rb") as lines:
        return PrefixEncoder({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids of a text column; null counts as empty. The file must exist on every executor."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(rank_file).encode
        return pd.Series([encode(t or "") for t in texts], dtype=object)

    # Spark computes a column that it takes for deterministic again for every Python function reading it.
    return ids.asNondeterministic()(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """Bytes that a column of token ids stands for."""

    @F.pandas_udf("binary")
    def data(rows: pd.Series) -> pd.Series:
        decode = encoder(rank_file).decode
        return pd.Series([decode(np.asarray(r).tolist()) for r in rows], dtype=object)

    return data(ids)


def token_digests(text: Column, rank_file: str) -> Column:
    """Token count of each text and the digests of its ids (decimal, joined by spaces) and of its decoded bytes.

    One function encodes, decodes and hashes, so the ids never leave the Python process.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder, rows = encoder(rank_file), []
        for text in texts:
            ids = coder.encode(text or "")
            rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(coder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document.

    A null text is empty, repeated rows and null ids each give their own row, other columns are ignored.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", token_digests(F.col("text"), rank_file).alias("t")).select("doc_id", "t.*")
