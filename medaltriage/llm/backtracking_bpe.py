"""Exact byte-pair encoding in linear time by backtracking, and decoding by an offset table.

Instead of merging pairs step by step, the encoder takes the longest vocabulary token at each
position, found by an Aho-Corasick automaton, and checks that it can stand beside the token
before it: whether merging both together would leave this very boundary.  If not, it tries the
next shorter token, and then steps back.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Stands for the end of a word inside token strings; byte characters never take it.
_END = " "
#: Words whose encoding a worker remembers; the latest ones stay when more are met.
REMEMBERED_WORDS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BacktrackingEncoder:
    """Encodes and decodes with a vocabulary of merged pairs whose words end in ``</w>``.

    ``definition`` is the text of a tokenizers JSON file with a byte-level BPE model that
    lower-cases, drops white space and marks word ends."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = special
        self.markers = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.characters = {b: c for b, c in enumerate(byte_characters())}
        self.remembered: dict[str, list[int]] = {}
        self.earlier: dict[str, list[int]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

        never = len(merges)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rank.setdefault((left, right), rank)
            self.parts.setdefault(whole, (left, right, rank))
        self.never = never
        keys = {self._key(token): i for token, i in vocabulary.items() if self._stands(i)}
        self.length = {i: len(key) for key, i in keys.items()}
        self.shorter = {i: next((keys[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in keys), -1)
                        for key, i in keys.items()}
        self.automaton = ahocorasick.Automaton()
        for key, i in keys.items():
            self.automaton.add_word(key, (len(key) - 1, i))
        self.automaton.make_automaton()

        pieces = {i: token for token, i in (vocabulary | special).items()}
        stored = [pieces.get(i, "").encode() + b" " for i in range(max(pieces) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in stored])))
        self.stored = np.frombuffer(b"".join(stored), dtype=np.uint8)

    @staticmethod
    def _key(token: str) -> str:
        return token[: -len(WORD_END)] + _END if token.endswith(WORD_END) and token != WORD_END else token

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge (0 left, 1 right) while ``token`` is merged, first to last,
        each with the rank of the merge that ends it."""
        found, ends = [], self.never
        while token in self.parts:
            found.append((token, ends))
            *both, ends = self.parts[token]
            token = both[side]
        return [*reversed([*found, (token, ends)])]

    def _boundary_holds(self, left: int, right: int, within: int) -> bool:
        """Whether no merge of a rank below ``within`` joins the facing edges of two tokens
        while each is being put together.  Of equal merges the leftmost comes first."""
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.rank.get((x, y), self.never)
            if rank < within and rank < x_ends and rank <= y_ends:
                return False
            if x_ends <= y_ends and i + 1 < len(a):
                i += 1
            elif j + 1 < len(b):
                j += 1
            elif i + 1 < len(a):
                i += 1
            else:
                return True

    def _stands(self, token: int) -> bool:
        """Whether merging a token's own text gives the token."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._boundary_holds(left, right, rank) and self._stands(left) and self._stands(right)

    def _fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_WORDS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._boundary_holds(left, right, self.never)
        return known

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self.characters.__getitem__, word.encode("utf-8", "surrogatepass"))) + _END
        # Matches come by their end, so the longest of those with one start is the last.
        longest = {end - back: token for end, (back, token) in self.automaton.iter(text)}
        if self.length[longest[0]] == len(text):
            return [longest[0]]
        length, shorter, fits = self.length, self.shorter, self._fits
        taken: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0 and (at + length[token] in dead or taken and not fits(taken[-1], token)):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += length[token]
                token = longest.get(at, -1)
            else:
                dead.add(at)
                last = taken.pop()
                at -= length[last]
                token = shorter[last]
        return taken

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.  Strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self.markers.split(text) if self.markers else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Each sigma is lowered by itself; Python alone would use the final form.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(lowered):
                known = self.remembered.get(word)
                if known is None:
                    if len(self.remembered) >= REMEMBERED_WORDS:
                        self.earlier, self.remembered = self.remembered, {}
                    known = self.remembered[word] = self.earlier.get(word) or self.encode_word(word)
                ids += known
        return ids

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The tokens' strings, joined by one space, copied out of one stored buffer."""
        pieces = []
        for at in range(0, len(ids), 1 << 18):
            some = np.asarray(ids[at: at + (1 << 18)], dtype=np.int64)
            starts, sizes = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            pieces.append(self.stored[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(pieces)[:-1].decode()


@cache
def encoder(definition: str) -> BacktrackingEncoder:
    """One encoder per worker and vocabulary."""
    return BacktrackingEncoder(definition)


def encode_documents(documents: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """doc_id and ``ids`` (token ids of the whole text; null and empty texts have none), and
    with ``decoded`` also the text that the ids decode to.

    ``vocabulary`` is the path of a tokenizers JSON file, read once and sent to the tasks."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids = [own.encode(text.as_py() or "") for text in some.column("text")]
                columns = [some.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([own.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: n_tokens, and SHA-256 digests of its ids (decimals joined by a space)
    and of the text they decode to."""
    encoded = encode_documents(documents, vocabulary, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
