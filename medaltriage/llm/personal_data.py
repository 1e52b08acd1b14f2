"""Personal data in texts: exact patterns, joined by a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and international phone numbers
in their usual forms.  Around other digits and at-signs, the random field scores whole
candidate spans of up to ``SPAN_TOKENS`` tokens and finds the best division of the
surrounding text into spans and plain tokens, so it also catches masked addresses, national
phone numbers and secret keys.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
SPAN_TOKENS = 12
#: Characters around a digit or at-sign that the random field reads.
WINDOW = 60

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word, a bracketed at or dot, or a single sign.
TOKEN = re.compile(r"[\[(](?:at|AT|dot|DOT)[\])]|\w+|[^\w\s]")
WORD_REST = re.compile(r"\w*")
SIGNS = re.compile(r"[0-9@]|(?:[\[(]| )(?:dot|DOT)(?:[\])]| )")
CUES = {"token": "secret", "key": "secret", "secret": "secret", "password": "secret", "passwd": "secret", "pwd": "secret",
        "phone": "phone", "tel": "phone", "call": "phone", "fax": "phone", "mobile": "phone",
        "card": "card", "visa": "card", "mail": "email", "email": "email", "contact": "email",
        "ip": "ip", "host": "ip", "server": "ip"}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches, by start and then by kind."""
    found, last = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, last, "email"))
    for match in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in match[0].split("."))):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


FEATURES = ["constant", "tokens", "words", "digits 1-3", "digits 4-8", "digits 9-11", "digits 12-19",
            "at", "dots", "address form", "octets", "luhn", "groups of digits", "phone groups", "plus", "brackets",
            "long mixed", "hexadecimal", "starts with sign", "ends with sign", "glued before", "glued after",
            *(f"after {kind} word" for kind in KINDS), "date form", "all letters", "kinds of signs in turns"]
AT, DOT = ({sign, *(a + word + b for a in ("", "[", "(") for word in (name, name.upper()) for b in ("", "]", ")"))} for sign, name in (("@", "at"), (".", "dot")))


def span_features(tokens: list[str], glued: list[bool], start: int, end: int) -> np.ndarray:
    """Features of tokens[start:end] as one piece.  ``glued[i]``: no space before token i."""
    own = [t for t in tokens[start:end] if t not in "[]" or end - start == 1]
    text, digits = "".join(own), "".join(c for t in own for c in t if "0" <= c <= "9")
    words = [t for t in own if t[0].isalnum() or t[0] == "_"]
    numbers, n = [t for t in words if t.isdigit()], len(digits)
    ats = [i for i, t in enumerate(own) if t in AT]
    address = len(ats) == 1 and 0 < ats[0] < len(own) - 3 and own[-2] in DOT and own[-1].isalpha() and all(
        (t in DOT or t in "_%+-") != (i % 2 == 0) for i, t in enumerate(own[ats[0] + 1:])) and own[0][0].isalnum() and not any(
        tokens[i] == "." and not glued[i + 1] for i in range(start, end - 1))
    groups = [len(t) for t in numbers]
    all_digits = len(numbers) == len(words) > 0 and set(own) - set(numbers) <= set("+-().")
    cues = {CUES.get(t.lower()) for t in tokens[max(0, start - 4): start]}
    kinds = ["0" <= c <= "9" or 2 * c.isupper() for c in text] if len(own) == 1 and len(text) >= 16 else []
    date = all_digits and len(groups) == 3 and sorted(groups)[-1] in (2, 4) and sorted(groups)[1] <= 2
    return np.array([
        1, (end - start) / SPAN_TOKENS, len(words) / SPAN_TOKENS, 1 <= n <= 3, 4 <= n <= 8, 9 <= n <= 11, 12 <= n <= 19,
        len(ats) == 1, any(t in DOT for t in own), address,
        len(groups) == 4 and len(own) == 7 and own[1::2] == ["."] * 3 and all(len(t) < 4 and int(t) < 256 for t in numbers),
        12 <= n <= 19 and all_digits and luhn(digits), all_digits,
        all_digits and len(groups) >= 3 and groups[-1] == 4 and groups[-2] == 3 and 2 <= groups[-3] <= 3, own[:1] == ["+"], "(" in own and ")" in own,
        len(own) == 1 and len(text) >= 16 and 0 < n < len(text), len(own) == 1 and len(text) >= 16 and not set(text.lower()) - set("0123456789abcdef"),
        not (own and (own[0][0].isalnum() or own[0] in "+(")), not (own and own[-1][-1].isalnum()),
        start > 0 and (glued[start] and tokens[start - 1] in "._%+-@/" or tokens[start - 1][1:] != "" and tokens[start - 1][0] in "[("), end < len(tokens) and glued[end] and tokens[end] in "@/-_",
        *(kind in cues for kind in KINDS), date, n == 0 and not ats, sum(a != b for a, b in zip(kinds, kinds[1:])) > 6], dtype=np.float64)


class SpanField:
    """Semi-Markov random field over plain tokens and spans of each kind."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(FEATURES), len(KINDS)))

    @staticmethod
    def candidates(tokens: list[str], glued: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and features of the spans that could be of some kind: single tokens with
        a digit, numbers of 7 to 19 digits in pieces, and pieces around one at and some dots."""
        count = lambda flags: np.cumsum([0, *flags]).tolist()
        digits = count(sum("0" <= c <= "9" for c in t) for t in tokens)
        letters = count(t[0].isalnum() and not t.isdigit() or t[0] == "_" for t in tokens)
        ats, dots = count(t in AT for t in tokens), count(t in DOT for t in tokens)
        opens = [t[0].isalnum() or t in "+(" for t in tokens]
        pairs = [(i, j) for j in range(1, len(tokens) + 1) if tokens[j - 1][-1].isalnum()
                 for i in range(max(0, j - SPAN_TOKENS), j) if opens[i] and (
                     digits[j] > digits[i] if j == i + 1 else
                     dots[j] > dots[i] and j > i + 2 if ats[j] == ats[i] + 1 else
                     ats[j] == ats[i] and letters[j] == letters[i] and 7 <= digits[j] - digits[i] <= 19)]
        starts, ends = (np.array(x, dtype=int) for x in zip(*pairs)) if pairs else (np.empty(0, int),) * 2
        return starts, ends, np.array([span_features(tokens, glued, i, j) for i, j in pairs]).reshape(-1, len(FEATURES))

    def decode(self, tokens: list[str], glued: list[bool]) -> list[tuple[int, int, str]]:
        """The best division: for each end, the best last piece, plain (score 0) or a span."""
        starts, ends, features = self.candidates(tokens, glued)
        scores = features @ self.weights
        kinds, best = scores.argmax(axis=1), scores.max(axis=1, initial=-np.inf)
        total, back, at = [0.0], [-1], 0
        for end in range(1, len(tokens) + 1):
            total.append(total[-1])
            back.append(-1)
            while at < len(ends) and ends[at] == end:
                if total[starts[at]] + best[at] > total[end]:
                    total[end], back[end] = total[starts[at]] + best[at], at
                at += 1
        found, end = [], len(tokens)
        while end > 0:
            if back[end] < 0:
                end -= 1
            else:
                found.append((int(starts[back[end]]), end, KINDS[kinds[back[end]]]))
                end = int(starts[back[end]])
        return found[::-1]

    def fit(self, examples: list[tuple[list[str], list[bool], list[tuple[int, int, str]]]], rounds: int = 12, rate: float = 0.5) -> None:
        """Maximum likelihood by adaptive gradient steps; expectations come from the forward
        and backward sums over all divisions."""
        prepared = [(len(t), *self.candidates(t, g), {(i, j): KINDS.index(k) for i, j, k in spans}) for t, g, spans in examples]
        squares = np.full_like(self.weights, 1e-3)
        for _ in range(rounds):
            for size, starts, ends, features, spans in prepared:
                scores = features @ self.weights
                pieces = np.logaddexp.reduce(scores, axis=1)
                forward, backward = np.zeros(size + 1), np.zeros(size + 1)
                firsts = np.searchsorted(ends, np.arange(size + 2))
                for end in range(1, size + 1):
                    own = slice(firsts[end], firsts[end + 1])
                    forward[end] = np.logaddexp.reduce(np.append(forward[starts[own]] + pieces[own], forward[end - 1]))
                order = np.argsort(starts, kind="stable")
                firsts = np.searchsorted(starts[order], np.arange(size + 2))
                for start in range(size - 1, -1, -1):
                    own = order[firsts[start]: firsts[start + 1]]
                    backward[start] = np.logaddexp.reduce(np.append(backward[ends[own]] + pieces[own], backward[start + 1]))
                expected = np.exp(forward[starts, None] + scores + backward[ends, None] - forward[size])
                for row, pair in enumerate(zip(starts.tolist(), ends.tolist())):
                    if pair in spans:
                        expected[row, spans[pair]] -= 1
                slope = features.T @ expected + 1e-3 * self.weights
                squares += slope ** 2
                self.weights -= rate * slope / np.sqrt(squares)


def tokenize(text: str) -> tuple[list[str], list[bool], list[tuple[int, int]]]:
    places = [m.span() for m in TOKEN.finditer(text)]
    return [text[a:b] for a, b in places], [i > 0 and places[i - 1][1] == a for i, (a, _) in enumerate(places)], places


def made_up_examples(count: int, seed: int = 3) -> list[tuple[list[str], list[bool], list[tuple[int, int, str]]]]:
    """Sentences of invented words around invented personal data, and around harmless numbers."""
    r = random.Random(seed)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda: "".join(r.choice("aeioulnrstmdk") for _ in range(r.randint(2, 9)))

    def card() -> str:
        body = digits(r.choice([14, 15, 15, 15]))
        full = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return r.choice(["", " ", "-"]).join(full[i: i + 4] for i in range(0, len(full), 4))

    def secret() -> str:
        body = [r.choice(r.choice(["0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFG23456789"])) for _ in range(r.randint(20, 44))]
        if r.random() < 0.3:  # keys with hardly a digit, some of them long
            body = [r.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNP") for _ in range(r.randint(20, 140))]
            body[r.randrange(len(body))] = r.choice("23456789")
        return "".join(body)

    def masked(at: str, dot: str) -> str:
        return f"{word()}{r.choice(['', '.' + word(), digits(2), dot + word()])}{at}{word()}{dot}{r.choice(['com', 'org', 'net', 'de'])}"

    makers = {
        "email": lambda: masked(*r.choice([("@", "."), (" at ", " dot "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("@", " dot ")])),
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: r.choice(["({a}) {b}-{c}", "{a}-{b}-{c}", "{a}.{b}.{c}", "+1 ({a}) {b}-{c}", "+49 {a} {b} {c}", "{a} {b} {c}"])
        .format(a=digits(3), b=digits(3), c=digits(4)),
        "secret": secret}
    harmless = [lambda: str(r.randint(0, 3000)), lambda: digits(r.randint(4, 11)), lambda: f"{r.randint(1900, 2050)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}",
                lambda: f"{r.randint(1, 28)}.{r.randint(1, 12)}.{r.randint(1900, 2050)}", lambda: f"{r.randint(1, 99)}.{r.randint(0, 99)}",
                lambda: f"{r.randint(0, 20)}.{r.randint(0, 20)}.{r.randint(0, 20)}", lambda: f"{r.randint(1, 999)},{digits(3)},{digits(3)}",
                lambda: f"{r.randint(0, 23)}:{digits(2)}", lambda: word() + digits(r.randint(1, 4)), lambda: f"@{word()}", lambda: f"{digits(2)}-{digits(3)}",
                lambda: next(n for n in iter(lambda: digits(16), "") if not luhn(n)), lambda: f"{word()} dot {word()}", lambda: f"{word()} at {word()} {digits(2)}",
                lambda: f"{digits(r.randint(1, 16))} {word()} at {word()}. {word()}", lambda: f"{word()} at {word()}. {word().title()} {word()}"]
    cues = {kind: [c for c, k in CUES.items() if k == kind] for kind in KINDS}
    examples = []
    for _ in range(count):
        text, places = "", []
        for _ in range(r.randint(1, 3)):
            text += " ".join(word() for _ in range(r.randint(1, 6))) + r.choice([" ", ". ", ", "])
            if r.random() < 0.55:
                kind = r.choice(KINDS)
                if r.random() < 0.5 or kind == "secret":
                    text += r.choice(cues[kind]) + r.choice([" ", ": ", ' = "', "="])
                value = makers[kind]()
                places.append((len(text), len(text) + len(value), kind))
                text += value + r.choice([" ", ". ", '" ', ", "])
            else:
                text += r.choice(harmless)() + " "
        tokens, glued, spans = tokenize(text)
        starts, ends = {a: i for i, (a, _) in enumerate(spans)}, {b: i + 1 for i, (_, b) in enumerate(spans)}
        found = [(starts[a], ends[b], kind) for a, b, kind in places]
        examples.append((tokens, glued, [s for s in found if s[1] - s[0] <= SPAN_TOKENS]))
    return examples


@cache
def trained_field(examples: int = 400) -> SpanField:
    """The field fitted on invented examples; the same on every call."""
    field = SpanField()
    field.fit(made_up_examples(examples))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The patterns' spans, and these with the field's further ones that touch none of them."""
    base = pattern_spans(text)
    covered, windows, at = [], [], 0
    for start, end in sorted((a, b) for a, b, _ in base):
        if covered and start < covered[-1][1]:
            start, end = covered[-1][0], max(end, covered.pop()[1])
        covered.append((start, end))
    for sign in SIGNS.finditer(text):
        place = sign.start()
        if windows and place + WINDOW <= windows[-1][1]:
            continue
        while at < len(covered) and covered[at][1] <= place:
            at += 1
        if at < len(covered) and covered[at][0] <= place:
            continue
        # A window never ends within a word: a key may be longer than the window is wide.
        end = WORD_REST.match(text, min(place + WINDOW, len(text))).end()
        if windows and place - WINDOW <= windows[-1][1]:
            windows[-1][1] = end
        else:
            start, least = max(0, place - WINDOW), windows[-1][1] if windows else 0
            while start > least and not text[start - 1].isspace():
                start -= 1
            windows.append([start, end])
    more = []
    for start, end in windows:
        tokens, glued, places = tokenize(text[start:end])
        for i, j, kind in field.decode(tokens, glued):
            a, b = start + places[i][0], start + places[j - 1][1]
            before = bisect_left(covered, (b,)) - 1
            if not (before >= 0 and covered[before][1] > a) and not (more and a < more[-1][1]):
                more.append((a, b, kind))
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, ``patterns`` and ``spans``: arrays of (start, end, kind) over the whole text.

    Places count code points from 0, ends exclusive.  ``spans`` holds all of ``patterns``.
    Null and empty texts have none."""
    field, span = trained_field(), "array<struct<start:int,end:int,kind:string>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "", field) for text in batch.column("text")]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f[i]] for f in found], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "patterns", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, patterns {span}, spans {span}")


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many of each pattern, a digest of the patterns' places, and all spans
    as ``kind:start:end`` joined by commas."""
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform("patterns", lambda s: s.kind)
    return find_personal_data(documents).select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, and ``n_chars`` counted
    anew.  All other columns stay; null texts stay null."""
    field = trained_field()

    def masked(text: str) -> str:
        parts, last = [], 0
        for start, end, kind in all_spans(text, field)[1]:
            if start >= last:
                parts += [text[last:start], f"[{kind}]"]
            last = max(last, end)
        return "".join(parts) + text[last:]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(clean, documents.schema).withColumn("n_chars", F.length("text").cast("long"))
