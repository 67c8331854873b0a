"""Byte-pair encoding and decoding of text columns.

A text is normalised, cut into words, and words not seen before are
encoded together: the symbols of all new words lie in one flat array, and every merge
round finds the lowest-ranked pair of each word by binary search over the sorted
pair keys. Arrow finds the different words of many texts and joins their cached ids
to documents, so the cost follows the number of different words.

The vocabulary is a ``tokenizers`` JSON file with a BPE model whose words end in
a suffix (lower case, white space dropped, bytes written as printable letters).
NULL texts encode to no ids. Ids are carried as little-endian unsigned 32-bit
integers in a binary column.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablelens.llm.batches import batch_pieces

#: Memory for the words, with the marks around them, that one task holds; beyond it, words not met for longest are forgotten, which changes no result.
CACHE_BYTES = 32_000_000
#: What Python needs for a cached word and its ids besides their letters and numbers.
ENTRY_BYTES = 200
#: Text encoded together; each different word in it is looked up once.
PIECE_BYTES = 2_000_000
#: White space to Python but not to the vocabulary's patterns.
SEPARATORS = regex.compile("[\x1c-\x1f]")
NO_RANK = np.iinfo(np.int32).max
#: Marks special tokens in the cache; no other chunk holds a space.
SPECIAL = " "


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Vocabulary, merge table and word cache of one task."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in added}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if added else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.parts = regex.compile(self.words.pattern + "| ")
        self.names = np.full(max([*ids.values(), *(t["id"] for t in added)]) + 1, "", dtype=object)
        for name, i in [*ids.items(), *((t["content"], t["id"]) for t in added)]:
            self.names[i] = name
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], dtype=np.uint32)
        self.final = np.array([ids[c + end] for c in letters], dtype=np.uint32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = np.uint32(len(self.names))  # below 65,536, so that a pair fits 32 bits
        keys = np.array([ids[a] * len(self.names) + ids[b] for a, b in pairs], dtype=np.uint32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.uint32)
        self.first_ranks = np.stack([self.rank_of(np.add.outer(self.inner * self.base, second)) for second in (self.inner, self.final)])
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.cached = 0

    def rank_of(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each pair key by binary search; NO_RANK for pairs that never merge."""
        slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[slot] == keys, self.ranks[slot], NO_RANK)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, merged together round by round."""
        raw = [w.encode("utf-8") for w in words]
        lengths = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw), dtype=np.int32), lengths)
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        ending = np.zeros(len(data), dtype=np.uint8)
        ending[last] = 1
        rank = np.append(self.first_ranks[ending[1:], data[:-1], data[1:]], np.int32(NO_RANK))  # pairs of single bytes
        rank[last] = NO_RANK
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            stays = best != NO_RANK
            done.append((word[~stays], symbols[~stays]))
            at = np.flatnonzero((rank == best) & stays)
            if len(at):  # of overlapping equal pairs, as in "aaa", every other one merges, from the left
                run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
                symbols[at] = self.merged[rank[at]]
                stays[at + 1] = False
            place = (np.cumsum(stays) - 1)[at]
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            rank[-1:] = NO_RANK
            stale = np.concatenate([place, place[place > 0] - 1])
            stale = stale[stale < len(symbols) - 1]
            rank[place] = NO_RANK
            stale = stale[word[stale] == word[stale + 1]]  # pairs that this round has changed
            rank[stale] = self.rank_of(symbols[stale] * self.base + symbols[stale + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        ids, ends = symbols[order].astype("<u4"), np.cumsum(np.bincount(word, minlength=len(raw))) * 4
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def chunks(self, text: str) -> list[str]:
        """The lower-cased text parted by white space, where no token can reach across."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lowered by itself
        text = text.lower()
        return self.words.findall(text) if SEPARATORS.search(text) else text.split()

    def keep(self, ids: dict[str, bytes]) -> None:
        self.cache.update(ids)
        self.cached += ENTRY_BYTES * len(ids) + sum(map(len, ids)) + sum(map(len, ids.values()))

    def unknown(self, chunks: Iterable[str]) -> list[str]:
        """The chunks without cached ids. Those that only the older half of the cache holds are taken over."""
        missing = [c for c in chunks if c not in self.cache]
        self.keep({c: self.older[c] for c in missing if c in self.older})
        return [c for c in missing if c not in self.older]

    def learn(self, chunks: list[str]) -> None:
        """Put the ids of chunks not met before into the cache."""
        mixed = [c for c in chunks if not c.isalpha()]
        parts = self.parts.findall(" ".join([*mixed, ""]))  # the words of all these chunks, with a space after each chunk
        if new := self.unknown({*chunks}.difference(mixed).union(parts) - {" "}):
            self.keep(dict(zip(new, self.merge(new), strict=True)))
        ids, own, ended = {}, [], iter(mixed)
        for part in parts:
            if part == " ":
                ids[next(ended)] = b"".join(own)
                own = []
            else:
                own.append(self.cache[part])
        self.keep(ids)

    def encode_array(self, texts: list[str | None]) -> pa.Array:
        """Ids of whole texts, as a binary array. Each different chunk is looked up once; Arrow puts the ids in their places."""
        chunks: list[str] = []
        ends = [0]
        for text in texts:
            if text and self.specials and "<" in text:
                for part in self.specials.split(text):
                    chunks += [SPECIAL + part] if part in self.special else self.chunks(part)
            elif text:
                chunks += self.chunks(text)
            ends.append(len(chunks))
        if self.cached > CACHE_BYTES // 3:  # a third is left for the words that one piece adds
            self.older, self.cache, self.cached = self.cache, {}, 0
        self.cache.update((SPECIAL + name, i) for name, i in self.special.items())
        places = pa.array(chunks, pa.string()).dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := self.unknown(different):
            self.learn(new)
        ids = pa.array([self.cache[c] for c in different], pa.binary()).take(places.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), b"")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts."""
        return self.encode_array(texts).to_pylist()

    def decode(self, ids: bytes | None) -> str:
        return " ".join(self.names[np.frombuffer(ids or b"", dtype="<u4")].tolist())


@lru_cache(maxsize=2)
def word_bpe(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Replace the text column by its binary ``ids`` and, if asked for, the text ``decoded`` from them.

    Texts are encoded and handed on in small pieces by one Python process a task. An empty table gives an empty table; the
    other columns stay, so they can't be named ``ids`` or ``decoded``.
    """
    others = [c for c in docs.columns if c != text_column]
    fields = [("ids", "binary", pa.binary()), *([("decoded", "string", pa.string())] if decoded else [])]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(vocabulary)
        for piece in batch_pieces(batches, text_column, PIECE_BYTES):
            made = [bpe.encode_array(piece.column(text_column).to_pylist())]
            if decoded:
                made.append(pa.array((bpe.decode(ids.as_py()) for ids in made[0]), pa.string()))
            made = [column.cast(kind) for column, (_, _, kind) in zip(made, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(piece.column, others), *made], names=[*others, *(name for name, _, _ in fields)])

    schema = docs.select(*others).schema
    for name, kind, _ in fields:
        schema = schema.add(name, kind)
    return docs.mapInArrow(encoded, schema)
