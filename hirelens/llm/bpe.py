"""Byte-pair encoding and decoding of whole texts with a given word vocabulary.

Each word holds its part boundaries and, beside them, the merge ranks of
neighbouring parts in one contiguous array.  The smallest rank is looked up
again and again, its boundary deleted and the two neighbouring ranks refreshed.
Words longer than ``SHORT`` parts use a heap instead, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import DataFrame

from hirelens.llm.rows import map_rows

SHORT = 64
CACHE_WORDS = 1_000_000
NO_RANK = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file (JSON text) with lower-cased words and a word-end mark."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.cache: dict[str, bytes] = {}

    def parts(self, word: str) -> list[str]:
        """The parts that a word's merges end in."""
        text = "".join(self.letters[b] for b in word.encode()) + self.end
        bounds = [*range(len(text) - len(self.end)), len(text)]
        if len(bounds) > SHORT:
            return self._parts_long(text, bounds)
        ranks = [self._rank(text, bounds, i) for i in range(len(bounds) - 2)]
        while ranks and (low := min(ranks)) < NO_RANK:
            i = ranks.index(low)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = self._rank(text, bounds, i)
            if i:
                ranks[i - 1] = self._rank(text, bounds, i - 1)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def _rank(self, text: str, bounds: list[int], i: int) -> int:
        a, b, c = bounds[i : i + 3]
        return self.ranks.get((text[a:b], text[b:c]), NO_RANK)

    def _parts_long(self, text: str, bounds: list[int]) -> list[str]:
        after = dict(zip(bounds, bounds[1:]))
        before = {b: a for a, b in after.items()}
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = after.get(a)
            c = after.get(b)
            if c is not None and (rank := self.ranks.get((text[a:b], text[b:c]))) is not None:
                heapq.heappush(heap, (rank, a, b, c))

        for a in bounds[:-2]:
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after.get(a) != b or after.get(b) != c:
                continue
            after[a], before[c] = c, a
            del after[b], before[b]
            offer(a)
            if a in before:
                offer(before[a])
        out, a = [], 0
        while a in after:
            out.append(text[a : after[a]])
            a = after[a]
        return out

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter, so a final capital sigma is an ordinary sigma.
        words = self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        cache = self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            if len(cache) > CACHE_WORDS:
                cache.clear()
            for w in words:
                if w not in cache:
                    cache[w] = array("I", [self.vocab[p] for p in self.parts(w)]).tobytes()
            return b"".join([cache[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_plain(text)
        pieces = self.special_pattern.split(text)
        return b"".join(array("I", [self.special[p]]).tobytes() if i % 2 else self._encode_plain(p) for i, p in enumerate(pieces))

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids, joined by spaces (the vocabulary file names no decoder)."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


OUTPUTS = {
    "n_tokens": "bigint",
    "ids": "array<int>",
    "decoded": "string",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def encode_documents(docs: DataFrame, tokenizer_file: str, outputs: Iterable[str] = ("n_tokens", "ids")) -> DataFrame:
    """Encode every whole ``text`` and decode it again, one row per document.

    ``outputs`` picks the columns beside ``doc_id``: ``n_tokens``, ``ids``,
    ``decoded``, and the SHA-256 of the ids (little-endian 32-bit) and of the
    decoded text.  A null text encodes as an empty one, with no tokens.
    Repeated rows stay, other columns are not read.  The vocabulary file is read
    once where the job is submitted and sent to the tasks.
    """
    outputs = tuple(outputs)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        bpe = WordBpe(shared.value)

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                ids = bpe.encode(text or "")
                made = {"n_tokens": len(ids) // 4}
                if "ids" in outputs:
                    made["ids"] = memoryview(ids).cast("I").tolist()
                if "ids_sha256" in outputs:
                    made["ids_sha256"] = hashlib.sha256(ids).hexdigest()
                if "decoded" in outputs or "decoded_sha256" in outputs:
                    made["decoded"] = bpe.decode(ids)
                    made["decoded_sha256"] = hashlib.sha256(made["decoded"].encode()).hexdigest()
                yield doc_id, *(made[name] for name in outputs)

        return run

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    return map_rows(docs.select("doc_id", "text"), schema, start)
