"""Token ids and token counts of whole texts under a byte-level BPE vocabulary.

A huge document is encoded in overlapping chunks.  Neighbouring chunks are
spliced where both encodings have a token boundary and the text goes from a
visible character to white space.  No token of this vocabulary's split rule holds
a visible character followed by white space, and the rule never looks back, so
the ids on each side of such a point do not depend on the other side: the splice
equals the encoding of the whole text.  If an overlap holds no such point, it is
widened until it does or the chunk reaches the end of the text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import map_texts, read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CHUNK_CHARS = 200_000
OVERLAP_CHARS = 500

# The split rule of byte-level BPE vocabularies, with possessive repeats (same matches, no backtracking).
SPLIT_RULE = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files spell each byte as a printable character: itself, or the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(spare)}


class Encoder:
    """Encodes texts to id arrays exactly as the vocabulary's own library does by default."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        vocab = spec["model"]["vocab"]
        ordered = all(vocab[m.replace(" ", "", 1)] == 256 + i for i, m in enumerate(merges))
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"] or not ordered:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary with ids in merge order")
        spelled = _byte_of_character()
        ranks = {bytes(spelled[c] for c in token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in self.special.values()}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_RULE, mergeable_ranks=ranks,
                                           special_tokens=self.special)
        self.token_bytes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.token_bytes[i] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self._encoding.encode(text, allowed_special="all"), dtype=np.uint32)
        return np.array(self._encoding.encode_ordinary(text), dtype=np.uint32)

    def _splice(self, text: str, start: int, left: np.ndarray, begin: int, right: np.ndarray,
                end: int) -> tuple[int, int, int] | None:
        """The last cut in ``(begin, end)`` valid in both encodings: its place, and the tokens each has before it."""
        left_ends, right_ends = np.cumsum(self.token_bytes[left]), np.cumsum(self.token_bytes[right])
        for cut in range(end - 1, begin, -1):
            if text[cut].isspace() and not text[cut - 1].isspace():
                shared = len(text[begin:cut].encode())
                before = len(text[start:begin].encode()) + shared
                i, j = int(np.searchsorted(left_ends, before)), int(np.searchsorted(right_ends, shared))
                if i < len(left_ends) and left_ends[i] == before and j < len(right_ends) and right_ends[j] == shared:
                    return cut, i + 1, j + 1
        return None

    def encode(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
        """Ids of the whole text; texts over ``chunk`` characters go through overlapping chunks."""
        done: list[np.ndarray] = []
        start, end, width = 0, min(chunk, len(text)), overlap
        ids = self._ids(text[:end])
        while end < len(text):
            begin = max(start, end - width)
            if begin == start:  # the overlap has grown to the whole chunk: encode it anew, twice as long
                end = min(len(text), start + 2 * (end - start))
                ids, width = self._ids(text[start:end]), overlap
                continue
            next_end = min(len(text), end + chunk)
            following = self._ids(text[begin:next_end])
            found = self._splice(text, start, ids, begin, following, end)
            if found is None:
                width *= 4
                continue
            cut, i, j = found
            done.append(ids[:i])
            start, end, ids, width = cut, next_end, following[j:], overlap
        return np.concatenate([*done, ids])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are counted
    each; existing columns of these names are replaced.
    """
    def make():
        encoder = load_encoder(vocabulary)

        def count(texts):
            return [len(t.encode()) for t in texts], [len(encoder.encode(t)) for t in texts]
        return count

    counted = map_texts(documents, make, [("n_bytes", "long", pa.int64()), ("n_tokens", "long", pa.int64())], text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, vocabulary_path()).drop("text")
