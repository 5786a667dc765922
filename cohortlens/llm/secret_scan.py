"""Finding secrets in texts: fixed patterns, and a sequence model for what they miss.

The patterns know passwords and keys by their names, access keys by their beginning and digests by
their alphabet. A linear-chain conditional random field adds secrets that look like none of these.
It tags every token as the beginning of a secret, its inside, or neither, from the token's shape,
the words and separators next to it and what the whole text is like; Viterbi's algorithm finds the
best tags of a text.

The model is fitted on a bounded sample of texts, each with a made-up secret and a made-up harmless
string put in, besides what the patterns find there.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_bytes import CHUNK_BYTES, SubstringHashes, mix, random_numbers

#: What is looked for by pattern; of "assign" the second group is the secret itself.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
KINDS = (*PATTERNS, "tagged")
MIN_SECRET = 8

OUTSIDE, BEGIN, INSIDE = range(3)


#: A text without any of these has nothing for "assign" to find.
_NAME_PARTS = ("passw", "secret", "token", "api")


def pattern_spans(text: str, longest_token: int | None = None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, where the secret itself starts) of everything the patterns find, in
    characters. Knowing the longest token saves looking for long ones in vain."""
    found, lowered = [], text.lower()
    for kind, pattern in PATTERNS.items():
        if not any(n in lowered for n in _NAME_PARTS) if kind == "assign" else (longest_token or 16) < 16:
            continue
        for m in pattern.finditer(text):
            value = m.start(2) if kind == "assign" else m.start()
            if m.end() - value >= MIN_SECRET:
                found.append((kind, m.start(), m.end(), value))
    return found


# Tokens are runs of letters, digits, characters beyond ASCII and +/_-. One bit tells what kind of
# character a token has (lower, upper, digit, symbol, beyond ASCII), and in the same way what lies
# between tokens (line end, = or :, quote, blank, other).
_KIND = np.full(256, 16, np.uint8)
for _characters, _bit in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 4),
                          (b"+/_-", 8), (b"\n\r", 1), (b"=:", 2), (b"\"'`", 4), (b" \t", 8)):
    _KIND[list(_characters)] = _bit
_IN_TOKEN = np.zeros(256, bool)
_IN_TOKEN[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-")] = True
_IN_TOKEN[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_WORD_TABLE = random_numbers(3, 256)[_LOWER]
#: Lengths in steps of half a power of two, up to 128.
_LENGTHS = np.floor(2 * np.log2(np.maximum(np.arange(129), 1))).astype(np.int32)
_N_LENGTHS, _N_SHAPES, _WORD_BUCKETS = 15, 15 * 32 + 1, 1024

#: How many values each feature has. Value 0 of all is kept for what pads short sequences.
_SIZES = {"shape": _N_SHAPES, "changes": 16 * _N_LENGTHS, "digits": 9 * 32, "before": 32 * 32, "after": 32,
          "word_before": _WORD_BUCKETS, "word_before_that": _WORD_BUCKETS, "shape_before": _N_SHAPES,
          "shape_after": _N_SHAPES, "file": 9 * 32}
_FIRST = dict(zip(_SIZES, np.cumsum([1, *_SIZES.values()]).tolist()))
_N_WEIGHTS = 1 + sum(_SIZES.values())


@dataclass
class Tokens:
    """The tokens of some texts: where each starts and ends in the texts' joined bytes, where each
    text's bytes and tokens start (one more entry than texts), and the number of the weight that
    each feature takes."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    firsts: np.ndarray
    features: list[np.ndarray]


def tokens_of(texts: list[str]) -> Tokens:
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    text_starts = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    steps = np.diff(_IN_TOKEN[data].astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1) + 1, np.flatnonzero(steps == -1) + 1
    firsts = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Tokens(starts, ends, text_starts, firsts, [starts] * len(_SIZES))

    kind = _KIND[data]
    turns = np.empty(2 * len(starts), np.int64)  # token, gap, token, gap ...
    turns[::2], turns[1::2] = starts, ends
    kinds = np.bitwise_or.reduceat(kind, turns).astype(np.int32)
    gap_before = np.concatenate([[1], kinds[1:-1:2]])
    lengths = ends - starts
    size = _LENGTHS[np.minimum(lengths, 128)]
    changed = np.concatenate([[True], kind[1:] != kind[:-1]])
    changes = np.add.reduceat(changed, turns, dtype=np.int32)[::2]
    digits = np.add.reduceat(kind == 4, turns, dtype=np.int32)[::2]
    own, gap_after = kinds[::2], kinds[1::2]
    shape = own * _N_LENGTHS - _N_LENGTHS + size
    word = (mix(SubstringHashes(data, _WORD_TABLE).between(starts, ends)) % np.uint64(_WORD_BUCKETS - 1)).astype(np.int32) + 1

    counts = np.diff(firsts)
    with_digits = np.concatenate([[0], np.cumsum(digits > 0)])[firsts]
    share = 8 * np.diff(with_digits) // np.maximum(counts, 1)
    file = np.repeat(share * 32 + np.minimum(np.log2(np.maximum(counts, 1)), 31).astype(np.int64), counts)

    def neighbour(values: np.ndarray, by: int) -> np.ndarray:
        """The value of the token ``by`` places on in the same text, else ``none``."""
        out = np.zeros_like(values)
        if by < 0:
            out[-by:] = values[:by]
        else:
            out[:-by] = values[by:]
        edges = firsts[:-1] if by < 0 else firsts[1:] - 1
        for n in range(abs(by)):
            at = edges + n if by < 0 else edges - n
            out[at[(at >= 0) & (at < len(out)) & (counts > n)]] = 0
        return out

    values = {"shape": shape, "changes": np.minimum(changes, 15) * _N_LENGTHS + size,
              "digits": 8 * digits // lengths * 32 + own, "before": gap_before * 32 + own, "after": gap_after,
              "word_before": neighbour(word, -1), "word_before_that": neighbour(word, -2),
              "shape_before": neighbour(shape + 1, -1), "shape_after": neighbour(shape + 1, 1), "file": file}
    return Tokens(starts, ends, text_starts, firsts, [_FIRST[n] + np.minimum(v, _SIZES[n] - 1) for n, v in values.items()])


@dataclass
class SecretTagger:
    """A linear-chain conditional random field: a row of three scores per feature value, and the
    score of each tag after each other one. Before and after a text comes OUTSIDE."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((_N_WEIGHTS, 3), np.float32))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((3, 3), np.float32))

    @classmethod
    def fit(cls, features: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.1,
            penalty: float = 1e-4) -> SecretTagger:
        """``features`` has a sequence, place and feature along its axes, ``tags`` a sequence and
        place. Short sequences end in zeros. Maximises the likelihood of the tags by gradient
        steps whose length follows from each weight's own gradients."""
        model = cls()
        if not len(features):
            return model
        model.weights[0, 1:] = -20  # padding is always outside
        n, length, k = features.shape
        parameters = (model.weights, model.transitions)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        before = np.concatenate([np.zeros((n, 1), tags.dtype), tags], 1)
        after = np.concatenate([tags, np.zeros((n, 1), tags.dtype)], 1)
        seen_pairs = np.bincount((before * 3 + after).ravel(), minlength=9).reshape(3, 3)
        for t in range(1, rounds + 1):
            scores = model.weights[features].sum(2, dtype=np.float64)
            emission = np.exp(scores - scores.max(2, keepdims=True))
            follow = np.exp(model.transitions.astype(float))
            forward, backward = np.empty((length + 1, n, 3)), np.empty((length + 1, n, 3))
            forward[0], backward[length] = np.eye(3)[OUTSIDE], follow[:, OUTSIDE]
            for i in range(length):
                forward[i + 1] = forward[i] @ follow * emission[:, i]
                forward[i + 1] /= forward[i + 1].sum(1, keepdims=True)
            for i in range(length - 1, -1, -1):
                backward[i] = (emission[:, i] * backward[i + 1]) @ follow.T
                backward[i] /= backward[i].sum(1, keepdims=True)
            likely = (forward[1:] * backward[1:]).transpose(1, 0, 2)
            likely /= likely.sum(2, keepdims=True)
            pairs = np.zeros((3, 3))
            for i in range(length + 1):
                right = emission[:, i] * backward[i + 1] if i < length else np.eye(3)[[OUTSIDE] * n]
                both = forward[i][:, :, None] * follow * right[:, None]
                pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            error = likely - np.eye(3)[tags]
            slope = np.stack([np.bincount(features.ravel(), np.repeat(error[:, :, s].ravel(), k), _N_WEIGHTS)
                              for s in range(3)], 1)
            slope[0] = 0
            for p, (m, v), g in zip(parameters, moments, (slope, pairs - seen_pairs)):
                g = g / n + penalty * p * (np.arange(len(p))[:, None] > 0 if p is model.weights else 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        return model

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((len(features[0]), 3), np.float32)
        for values in features:
            total += self.weights[values]
        return total

    def tag(self, scores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The best tags of texts whose tokens start at ``firsts``.

        Where OUTSIDE leads by more than any neighbours could make up for, it is part of the best
        tags, so only the runs of tokens between such places need the algorithm."""
        follow, tags = self.transitions, np.zeros(len(scores), np.uint8)
        most = max(float((follow[:, s, None] + follow[s] - follow[:, OUTSIDE, None] - follow[OUTSIDE]).max())
                   for s in (BEGIN, INSIDE))
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= most + 1e-3)
        if not len(unsure):
            return tags
        is_first = np.zeros(len(scores) + 1, bool)
        is_first[firsts] = True
        starts = np.flatnonzero(np.concatenate([[True], np.diff(unsure) > 1]) | is_first[unsure])
        lengths = np.diff(np.append(starts, len(unsure)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = unsure[starts[order]], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # runs longer than each number
        best, came = follow[OUTSIDE] + scores[starts], np.zeros((len(scores), 3), np.uint8)
        for i in range(1, lengths[0]):
            n, at = running[i], starts[:running[i]] + i
            ways = best[:n, :, None] + follow
            came[at] = ways.argmax(1)
            best[:n] = ways.max(1) + scores[at]
        tags[starts + lengths - 1] = (best + follow[:, OUTSIDE]).argmax(1)
        for i in range(lengths[0] - 1, 0, -1):
            at = starts[:running[i]] + i
            tags[at - 1] = came[at, tags[at]]
        return tags


_NAMES = ("password", "pwd", "auth", "credential", "private_key", "client_secret", "access", "session", "signature",
          "key", "Authorization", "bearer", "webhook", "dsn")
_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
_FORMS = ('{} = "{}"', "{}: {}", '"{}": "{}"', "{}={}", "{} {}", "'{}' : '{}'")


def made_up_secret(rng: random.Random) -> tuple[str, int]:
    """A random secret as it might stand in a text, and where in it the secret itself starts."""
    alphabet = rng.choice(_ALPHABETS)
    part = lambda low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    value = ".".join(part(16, 40) for _ in range(3)) if rng.random() < 0.15 else part(20, 64)
    if rng.random() < 0.15:
        return value, 0
    whole = rng.choice(_FORMS).format(rng.choice(_NAMES), value)
    return whole, whole.index(value)


def made_up_harmless(rng: random.Random, words: list[str]) -> str:
    """A random string that isn't secret, though it looks technical: a number, an assignment of a
    plain word, an address, a name from a program, a date."""
    word = lambda: rng.choice(words or ["value"])
    number = lambda n: str(rng.randrange(10 ** (n - 1), 10 ** n))
    return rng.choice([
        lambda: number(rng.randint(4, 20)), lambda: rng.choice(_FORMS).format(rng.choice((*_NAMES, word())), word()),
        lambda: f"https://www.{word()}.org/{word()}/{word()}-{word()}?id={number(6)}", lambda: f"{word()}.{number(2)}@{word()}.com",
        lambda: "".join(word().title() for _ in range(rng.randint(2, 5))), lambda: "_".join(word() for _ in range(rng.randint(2, 6))),
        lambda: f"20{number(2)}-1{rng.randrange(3)}-{number(2)}T{number(2)}:{number(2)}", lambda: "-".join(number(4) for _ in range(4)),
        lambda: word() * rng.randint(2, 4), lambda: f"{rng.choice(_NAMES)}: {number(rng.randint(3, 12))}"])()


def _put_in(text: str, piece: str, rng: random.Random) -> tuple[str, int]:
    """``piece`` between two words at a random place, and where it starts."""
    at = text.find(" ", rng.randrange(len(text) + 1))
    at = len(text) if at < 0 else at
    return f"{text[:at]} {piece}{text[at:]}", at + 1


def training_sequences(text: str, rng: random.Random, length: int = 24) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of a few stretches of a text with a made-up secret and a harmless string."""
    harmless = made_up_harmless(rng, re.findall(r"[^\W\d_]+", text[:5000]))
    text, harmless_at = _put_in(text, harmless, rng)
    secret, value_at = made_up_secret(rng)
    text, secret_at = _put_in(text, secret, rng)
    harmless_at += (len(secret) + 1) * (secret_at <= harmless_at)
    known = pattern_spans(text)
    spans = [(secret_at + value_at, secret_at + len(secret)), *((value, end) for _, _, end, value in known)]

    found = tokens_of([text])
    in_bytes = lambda place: 1 + len(text[:place].encode())
    tags = np.zeros(len(found.starts), np.int64)
    for start, end in spans[:50]:
        covered = np.flatnonzero((found.ends > in_bytes(start)) & (found.starts < in_bytes(end)))
        tags[covered[tags[covered] == OUTSIDE]] = INSIDE
        tags[covered[:1]] = BEGIN
    places = [secret_at, harmless_at, rng.randrange(len(text)), *(start for _, start, _, _ in known[:1])]
    features, sequences = np.stack(found.features, 1), []
    for place in places:
        first = max(0, int(np.searchsorted(found.starts, in_bytes(place))) - rng.randint(2, length // 2))
        cut, cut_tags = np.zeros((length, features.shape[1]), np.int64), np.zeros(length, np.int64)
        n = len(features[first:first + length])
        cut[:n], cut_tags[:n] = features[first:first + length], tags[first:first + length]
        sequences.append((cut, cut_tags))
    return sequences


def fit_tagger(docs: DataFrame, max_fit_texts: int = 1000) -> SecretTagger:
    """A tagger for texts like those of ``docs``, fitted on about ``max_fit_texts`` of them, taken by
    a hash of the text."""
    share = max_fit_texts / max(1, docs.count())
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).distinct().where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def run(batches):
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                rows = training_sequences(text, random.Random(text))
                yield pa.RecordBatch.from_pydict({"features": pa.array([f.ravel().tolist() for f, _ in rows], pa.list_(pa.int32())),
                                                  "tags": pa.array([t.tolist() for _, t in rows], pa.list_(pa.int32()))})

    rows = sample.mapInArrow(run, "features array<int>, tags array<int>").toArrow()
    tags = np.array(rows.column("tags").to_pylist(), np.int64)
    features = np.array(rows.column("features").to_pylist(), np.int64)
    return SecretTagger.fit(features.reshape(*tags.shape, len(_SIZES)), tags) if len(tags) else SecretTagger()


def _tagged_spans(texts: list[str], found: Tokens, model: SecretTagger) -> list[list[tuple[int, int]]]:
    """What the model tags in each text, in characters."""
    tags = model.tag(model.scores(found.features), found.firsts)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    secret = np.flatnonzero(tags)
    if not len(secret):
        return spans
    is_first = np.zeros(len(tags) + 1, bool)
    is_first[found.firsts] = True
    opens = np.concatenate([[True], np.diff(secret) > 1]) | (tags[secret] == BEGIN) | is_first[secret]
    first = secret[opens]
    last = secret[np.append(np.flatnonzero(opens)[1:], len(secret)) - 1]
    owner = np.searchsorted(found.firsts, first, side="right") - 1
    for i in np.unique(owner):
        data, done, at = texts[i].encode(), 0, 0
        for a, b in zip(found.starts[first[owner == i]], found.ends[last[owner == i]]):
            a, b = a - found.text_starts[i], b - found.text_starts[i]
            start = at + len(data[done:a].decode())
            done, at = b, start + len(data[a:b].decode())
            spans[i].append((start, at))
    return spans


def _all_spans(text: str, tagged: list[tuple[int, int]], longest_token: int) -> list[dict]:
    known = [(start, end, kind) for kind, start, end, _ in pattern_spans(text, longest_token)]
    added, ends = [], 0
    covered = sorted((a, b) for a, b, _ in known)
    i = 0
    for start, end in tagged:
        while i < len(covered) and covered[i][0] < end:
            ends = max(ends, covered[i][1])
            i += 1
        if end - start >= MIN_SECRET and ends <= start:
            added.append((start, end, "tagged"))
    return [{"kind": k, "start": a, "end": b}
            for a, b, k in sorted(known + added, key=lambda s: (s[0], KINDS.index(s[2])))]


def scan_texts(texts: list[str], model: SecretTagger) -> list[list[dict]]:
    """All secrets in each text as kind, start and end."""
    found = tokens_of(texts)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(texts)), np.diff(found.firsts)), found.ends - found.starts)
    return [_all_spans(*row) for row in zip(texts, _tagged_spans(texts, found, model), longest.tolist())]


def find_secrets(docs: DataFrame, model: SecretTagger | None = None) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``; null counts as empty): doc_id
    and ``spans``, an array of (kind, start, end) in characters, ordered by start and then as in
    ``KINDS``.

    - assign: a value of 8 or more characters after ``password``, ``token`` or the like and ``=`` or ``:``
    - access: ``AKIA`` and at least 12 capital letters or digits
    - hex: 32 or more lower-case hexadecimal digits
    - tagged: what ``model`` finds besides, if it has 8 or more characters and touches none of the
      others. Without a model one is fitted on ``docs``.
    """
    model = model or fit_tagger(docs)

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            first = 0
            while first < len(texts):
                last, held = first, 0
                while last < len(texts) and (last == first or held + len(texts[last]) <= CHUNK_BYTES):
                    held += len(texts[last])
                    last += 1
                spans = pa.array(scan_texts(texts[first:last], model), _SPANS)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), spans], ["doc_id", "spans"])
                first = last

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
