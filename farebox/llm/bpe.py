"""Exact BPE encoding and decoding that tokenises every shared chunk of text once.

Texts are cut into chunks by their content: a rolling hash of the last bytes before a white space decides whether
a chunk ends there, so the same words are cut the same way in every text. A worker keeps the token ids of the
chunks it has seen; only new ones go to the tokenizer.

Where a merge could cross the join of two chunks, the join is repaired: both chunks are encoded together, and if that
differs from their ids apart, they become one chunk, whose own joins are tested again, until all joins agree. BPE ids
are those of the whole text if they are right for every two neighbouring tokens, so agreement at all joins is enough.
No merge can cross a join if no token of the vocabulary reaches from a character into the white space after it.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farebox.llm.textbatch import WHITE_SPACE, mix, span_hashes, text_udf

VOCABULARY = "word_bpe_49k.json"
#: Of 16 white spaces, this many end a chunk.
CUTS_OF_16 = 15
CACHE_CHUNKS = 1 << 19


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary, reusing the ids of chunks seen before."""

    def __init__(self, path: str, cuts_of_16: int = CUTS_OF_16, cache_chunks: int = CACHE_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._start(Tokenizer.from_file(path), cuts_of_16, cache_chunks)

    def _start(self, tokenizer, cuts_of_16: int, cache_chunks: int) -> None:
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_of_16, self.cache_chunks = cuts_of_16, cache_chunks
        self.kinds: dict[int, bool] = {}
        self.joins: dict[int, bool] = {}
        self.merges_into = _white_space_in_merges(self.tokenizer.get_vocab())
        if any(re.search(r"\s", x.content) for x in self.tokenizer.get_added_tokens_decoder().values()):
            self.cuts_of_16 = 0  # such a token can span many chunks, so texts stay whole
        bar, a, b, both = self._tokenise(["|", "a", "b", "a\n|\nb"])
        self.bar = bar[0] if len(bar) == 1 and a + bar + b == both else None
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _tokenise(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenise_many(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short chunks and the number of each chunk's ids.

        Most go to the tokenizer as one text with a bar on a line of its own between them, which saves a call for
        each; chunks with a bar, or a vocabulary that does not keep the bar apart, are encoded one by one.
        """
        plain = [k for k, x in enumerate(chunks) if self.bar is not None and "|" not in x]
        alone = sorted(set(range(len(chunks))) - set(plain))
        out: list = [None] * len(chunks)
        for first in range(0, len(plain), 4096):
            part = plain[first : first + 4096]
            ids = np.array(self._tokenise(["\n|\n".join(chunks[k] for k in part)])[0], np.uint32)
            bars = np.flatnonzero(ids == self.bar)
            for k, a, b in zip(part, [0, *(bars + 1).tolist()], [*bars.tolist(), len(ids)], strict=True):
                out[k] = ids[a:b]
        for k, ids in zip(alone, self._tokenise([chunks[k] for k in alone]), strict=True):
            out[k] = np.array(ids, np.uint32)
        return np.concatenate(out), np.fromiter(map(len, out), np.int64, len(out))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the chunks: the texts' own, and white spaces that a rolling hash of four bytes picks."""
        space = np.flatnonzero(WHITE_SPACE[data[1:]] & ~WHITE_SPACE[data[:-1]]) + 1
        window = np.zeros(len(space), np.uint64)
        for back in range(1, 5):
            window = window * np.uint64(257) + data[np.maximum(space - back, 0)]
        cuts = space[(mix(window) & np.uint64(15)) < self.cuts_of_16]
        starts = np.zeros(len(data) + 1, bool)
        starts[cuts] = True
        starts[offsets] = True
        doubtful = cuts[self.merges_into[data[cuts]] | ~self._kinds_agree(data, cuts)]
        return self._repair(data, np.flatnonzero(starts[:-1]), np.setdiff1d(doubtful, offsets))

    def _kinds_agree(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Whether the tokenizer splits at each cut, by one example for every kind of characters around it."""
        sides = np.zeros(len(cuts), np.uint64)
        for step in range(-4, 5):  # four bytes before the cut hold its last character, four after the space the next
            place = np.clip(cuts + step, 0, len(data) - 1)
            sides = (sides << np.uint64(7)) ^ (sides >> np.uint64(57)) ^ _CHARACTER_KIND[data[place]].astype(np.uint64)
        new = np.array([k for k in np.unique(sides).tolist() if k not in self.kinds], np.uint64)
        if len(new):
            order = np.argsort(sides)
            places = cuts[order[np.searchsorted(sides[order], new)]].tolist()
            parts = [(_text(data[max(at - 4, 0) : at]), _text(data[at : at + 5])) for at in places]
            self.kinds.update(zip(new.tolist(), self._agree(parts, may_be_empty=True), strict=True))
        differ = [k for k, agree in self.kinds.items() if not agree]
        return ~np.isin(sides, np.array(differ, np.uint64)) if differ else np.ones(len(cuts), bool)

    def _agree(self, pairs: list[tuple[str, str]], may_be_empty: bool) -> list[bool]:
        """Whether two neighbouring texts have the same ids together as apart.

        A chunk of unknown characters has no ids, and the tokens on its two sides can merge. So it may not stay alone.
        """
        ids = self._tokenise([x for left, right in pairs for x in (left, right, left + right)])
        return [left + right == both and (may_be_empty or bool(left and right)) for left, right, both in zip(ids[::3], ids[1::3], ids[2::3], strict=True)]

    def _repair(self, data: np.ndarray, starts: np.ndarray, doubtful: np.ndarray) -> np.ndarray:
        """Starts of the chunks that are left once every doubtful join agrees."""
        while len(doubtful):
            at = np.searchsorted(starts, doubtful)
            end = np.append(starts[1:], len(data))
            keys = span_hashes(data, starts, end)
            joins = mix(keys[at - 1] * np.uint64(0x9E3779B97F4A7C15) + keys[at])
            distinct, first, which = np.unique(joins, return_index=True, return_inverse=True)
            if len(self.joins) > self.cache_chunks:
                self.joins.clear()
            new = [(k, at[n]) for k, n in zip(distinct.tolist(), first.tolist(), strict=True) if k not in self.joins]
            pairs = [(_text(data[starts[n - 1] : starts[n]]), _text(data[starts[n] : end[n]])) for _, n in new]
            self.joins.update(zip((k for k, _ in new), self._agree(pairs, may_be_empty=False), strict=True))
            agree = np.array([self.joins[k] for k in distinct.tolist()])[which]
            if agree.all():
                break
            starts, doubtful = np.delete(starts, at[~agree]), doubtful[agree]
        return starts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's ids start and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        keys = span_hashes(data, start, end)
        place = self._find(keys)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            if len(self.keys) + len(missing) > self.cache_chunks:
                self._forget()
                missing = np.arange(len(keys))
            new, first = np.unique(keys[missing], return_index=True)
            raw, first = data.tobytes(), missing[first]
            flat, sizes = self._tokenise_many([raw[a:b].decode("utf-8") for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)])
            where = np.searchsorted(self.keys, new)
            self.at = np.insert(self.at, where, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, where, sizes)
            self.keys = np.insert(self.keys, where, new)
            self.ids = np.concatenate([self.ids, flat])
            place = self._find(keys)
        sizes, at = self.sizes[place], self.at[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(int(ends[-1])) + np.repeat(at - (ends - sizes), sizes)]
        return ids, np.append(0, ends)[np.searchsorted(start, offsets)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Where the cache holds each key; -1 for one that it lacks."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, place, -1)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text that each text's ids stand for, special tokens included."""
        return self.tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)], skip_special_tokens=False)


#: Letters a-z and A-Z behave alike beside a join, and so do digits; any other byte stands for itself.
_CHARACTER_KIND = np.arange(256, dtype=np.uint8)
_CHARACTER_KIND[[*range(65, 91), *range(97, 123)]] = 97
_CHARACTER_KIND[48:58] = 48
#: How vocabularies write white space: as it is, as the letters of byte-level ones, or as a low block.
_WHITE_MARKS = {chr(shift + b): b for shift in (0, 0x100) for b in np.flatnonzero(WHITE_SPACE).tolist()} | {"\u2581": 0x20}
_encoders: dict[str, ChunkEncoder] = {}


def _white_space_in_merges(vocabulary: dict[str, int]) -> np.ndarray:
    """Marks the white-space bytes that a merge may take in after another character.

    So it is if a token holds both, or if the vocabulary lacks the white space: its neighbours may then merge.
    """
    marks = "".join(_WHITE_MARKS)
    reach = re.compile(f"[^{marks}]([{marks}])")
    out = WHITE_SPACE.copy()
    out[[b for mark, b in _WHITE_MARKS.items() if mark in vocabulary]] = False
    out[[_WHITE_MARKS[x] for token in vocabulary for x in reach.findall(token)]] = True
    return out


def _text(data: np.ndarray) -> str:
    return data.tobytes().decode("utf-8", errors="ignore")


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file; it lives as long as the worker, and so do the chunks it knows."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def encode_texts(vocabulary: str, text: str | Column = "text") -> Column:
    """Column of token id arrays. A null or empty text has none."""

    def encode(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids, ends = encoder(vocabulary).encode(data, offsets)
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))

    return text_udf(encode, "array<int>")(text)


def token_digests(vocabulary: str, text: str | Column = "text") -> Column:
    """Struct of ``n_tokens``, SHA-256 of the ids (little-endian, 32 bits each) and SHA-256 of the decoded text."""

    def digest(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        own = encoder(vocabulary)
        ids, ends = own.encode(data, offsets)
        raw = ids.astype("<u4").tobytes()
        spans = list(zip((4 * ends[:-1]).tolist(), (4 * ends[1:]).tolist(), strict=True))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(ends)),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in spans], pa.string()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in own.decode(ids, ends)], pa.string()),
            ],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return text_udf(digest, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")(text)


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", token_digests(vocabulary_path()).alias("t")).select("doc_id", "t.*")
