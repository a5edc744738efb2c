"""Byte-pair encoding by backtracking, and decoding by an offset table.

Merging pairs in rank order gives one token sequence for a word.  That
sequence is the only way to cut the word into tokens in which every
neighbouring pair is *compatible*: encoding the two tokens' joined bytes gives
the same two tokens again.  So a word is encoded from left to right: take the
longest token that matches (found by an Aho-Corasick automaton), keep it if
it is compatible with the token before it, else try the next shorter one,
and step back when none is left.  Positions that failed are remembered,
which keeps the work linear in the length of the word.

Decoding looks up each token's bytes in one byte table by offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

#: How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: From this character on, letter classes differ between Unicode versions.
_PLAIN_BELOW = "԰"
#: Most words and pairs that a worker remembers at a time.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in a vocabulary
    file: printable Latin-1 bytes stand for themselves, the others are
    numbered from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        byte_of = {letter: value for value, letter in enumerate(byte_letters())}
        ids = spec["model"]["vocab"]
        as_bytes = lambda token: bytes(byte_of[letter] for letter in token)
        self.token = {i: as_bytes(token) for token, i in ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        #: (left, right) -> rank, and merged token -> (rank, left, right)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.token |= {i: text.encode() for text, i in self.special.items()}


def _spine(vocabulary: Vocabulary, token: int, side: int) -> list[tuple[int, int, float]]:
    """The tokens that stand at one edge of ``token`` while it is built up, each
    with the merge rank that made it and the rank that used it."""
    out, used = [], float("inf")
    while token in vocabulary.parts:
        made = vocabulary.parts[token]
        out.append((token, made[0], used))
        token, used = made[side], made[0]
    return [*out, (token, -1, used)]


class Encoder:
    """Encodes and decodes text with one vocabulary; made once per worker."""

    def __init__(self, content: str):
        self.vocabulary = v = Vocabulary(content)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._chunks = _Chunks(self)
        self._spines: tuple[dict, dict] = ({}, {})
        whole = {i: t for i, t in v.token.items() if i not in v.special.values() and self._is_whole(i)}
        by_bytes = {t: i for i, t in whole.items()}
        self._length = {i: len(t) for i, t in whole.items()}
        #: For each token, the longest other token that it begins with.
        self._shorter = {
            i: next((by_bytes[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_bytes), None)
            for i, t in whole.items()
        }
        self._matches = ahocorasick.Automaton()
        self._single = [by_bytes.get(bytes([b])) for b in range(256)]
        for i, t in whole.items():
            if len(t) > 1:
                self._matches.add_word(t.decode("latin-1"), (len(t) - 1, i))
        self._matches.make_automaton()
        self._split_special = re.compile("(" + "|".join(map(re.escape, v.special)) + ")") if v.special else None
        self._split_words = regex.compile(WORD_PATTERN)
        self._by_class = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        sizes = np.zeros(max(v.token) + 1, np.int64)
        for i, t in v.token.items():
            sizes[i] = len(t)
        #: Token i has the bytes ``table[offsets[i]:offsets[i + 1]]``.
        self.offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.table = np.frombuffer(b"".join(v.token.get(i, b"") for i in range(len(sizes))), np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        if token not in self._spines[side - 1]:
            self._spines[side - 1][token] = _spine(self.vocabulary, token, side)
        return self._spines[side - 1][token]

    def _joins(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging by rank joins some part of ``left`` with some part of
        ``right``, by a merge of lower rank than ``before``."""
        for a, made_a, used_a in self._edge(left, 2):
            for b, made_b, used_b in self._edge(right, 1):
                rank = self.vocabulary.rank.get((a, b))
                # Of overlapping merges of one rank, the left one is done.
                if rank is not None and made_a < rank and made_b < rank and rank < used_a and rank <= used_b and rank < before:
                    return True
        return False

    def _is_whole(self, token: int) -> bool:
        """Whether merging by rank turns the token's bytes into this token."""
        if token not in self.vocabulary.parts:
            return True
        rank, left, right = self.vocabulary.parts[token]
        return not self._joins(left, right, rank) and self._is_whole(left) and self._is_whole(right)

    def compatible(self, left: int, right: int) -> bool:
        """The pair table, filled as pairs are met."""
        if (left, right) not in self._pairs:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            self._pairs[left, right] = not self._joins(left, right)
        return self._pairs[left, right]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word, by backtracking over longest matches."""
        n = len(word)
        longest = [self._single[b] for b in word]
        for last, (back, token) in self._matches.iter(word.decode("latin-1")):
            longest[last - back] = token  # ends only grow: the last match at a start is the longest
        lengths, pairs = self._length, self._pairs
        tokens: list[int] = []
        failed: set[int] = set()
        at, token = 0, longest[0]
        while True:
            if token is None:  # nothing fits here: take the token before it back
                failed.add(at)
                token = tokens.pop()
                at -= lengths[token]
                token = self._shorter[token]
                continue
            after = at + lengths[token]
            if tokens:
                fits = pairs.get((tokens[-1], token))
                if fits is None:
                    fits = self.compatible(tokens[-1], token)
            else:
                fits = True
            if fits and after not in failed:
                tokens.append(token)
                if after == n:
                    return tokens
                at, token = after, longest[after]
            else:
                token = self._shorter[token]

    def unknown_chunks(self, texts: list[str], most: int = REMEMBERED) -> list[str]:
        """The chunks between spaces in ``texts`` that the encoder doesn't remember.
        If it remembers more than ``most``, it forgets them first, so that none is missed later."""
        if len(self._chunks) > most:
            self._chunks.clear()
        found: set[str] = set()
        for text in texts:
            found.update(text.split(" "))
        return list(found.difference(self._chunks))

    def remember(self, chunks: dict[str, bytes]) -> None:
        """Take the ids (32-bit, little-endian) of chunks, each with the space before it."""
        if len(self._chunks) + len(chunks) > REMEMBERED:
            self._chunks.clear()
        self._chunks.update(chunks)

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode text whose neighbours don't change how it is cut into words."""
        if chunk.isascii() or max(chunk) < _PLAIN_BELOW:
            found = self._split_words.findall(chunk)
        else:  # the tokenizers library's own letter classes
            found = [chunk[a:b] for _, (a, b) in self._by_class.pre_tokenize_str(chunk)]
        out = []
        for word in found:
            ids = self._words.get(word)
            if ids is None:
                if len(self._words) >= REMEMBERED:
                    self._words.clear()
                ids = self._words[word] = array("I", self.encode_word(word.encode())).tobytes()
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit numbers.  Special tokens that
        are spelled out in the text become their own ids."""
        parts = self._split_special.split(text) if self._split_special else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(array("I", [self.vocabulary.special[part]]).tobytes())
            elif part:
                # A space before a visible character always begins a word.
                simple = _ODD_SPACE.search(part) is None
                first, *rest = part.split(" ") if simple else _WORD_SPACE.split(part)
                if first:
                    out.append(self._encode_chunk(first))
                out.extend(map(self._chunks.__getitem__, rest))
        return np.frombuffer(b"".join(out), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a token sequence, gathered from the byte table."""
        ids = ids.astype(np.int64)
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        shift = self.offsets[ids] - (np.cumsum(sizes) - sizes)
        return self.table[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a token sequence; bytes that aren't UTF-8 are replaced."""
        return self.decode_bytes(ids).tobytes().decode("utf-8", errors="replace")


_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")


class _Chunks(dict):
    """Ids of the chunks between single spaces, each with the space before it."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[chunk] = self._encoder._encode_chunk(" " + chunk)
        return ids


_encoders: dict[int, Encoder] = {}


def encoder_for(content: str) -> Encoder:
    """The worker's encoder for a vocabulary, built on first use."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(content)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file on the driver; a few MB, sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def map_token_ids(docs: DataFrame, vocabulary_path: str, per_text, fields: T.StructType, text: str = "text", prepare=None) -> DataFrame:
    """Encode every text and add what ``per_text(encoder, text, ids)`` returns.

    ``per_text`` yields the rows of a text, each with the values of
    ``fields``.  Every other column of ``docs`` is repeated with them; a
    column with the name of a new one is replaced.  Null text is empty.
    ``prepare(encoder, texts)``, if given, sees each run of texts before.
    """
    session = docs.sparkSession
    content = session.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = [c for c in docs.columns if c not in fields.names and c != text]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("\0text"))
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields.fields])
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(content.value)
        for batch in batches:
            texts, carried = batch.column(len(kept)), batch.select(range(len(kept)))
            for at in range(0, len(texts), 1000):
                rows, values = [], [[] for _ in types]
                part = [text or "" for text in texts.slice(at, 1000).to_pylist()]
                if prepare:
                    prepare(encoder, part)
                for i, text in enumerate(part):
                    for row in per_text(encoder, text, encoder.encode(text)):
                        rows.append(at + i)
                        for column, value in zip(values, row, strict=True):
                            column.append(value)
                same = carried.take(pa.array(rows, pa.int64())).columns
                yield pa.RecordBatch.from_arrays(
                    [*same, *(pa.array(v, t) for v, t in zip(values, types, strict=True))], schema.names
                )

    return source.mapInArrow(run, schema)


ENCODED = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
DECODED = T.StructType([T.StructField("text", T.StringType())])


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Replace each text by its token ids, in ``token_ids``."""
    return map_token_ids(docs, vocabulary_path, lambda _, __, ids: [(ids.astype(np.int32),)], ENCODED, text)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Turn ``token_ids`` back into ``text``; null ids are an empty text."""
    content = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("string")
    def text_of(ids):
        encoder = encoder_for(content.value)
        return ids.map(lambda x: "" if x is None else encoder.decode(np.asarray(x)))

    return encoded.withColumn("text", text_of("token_ids")).drop("token_ids")
