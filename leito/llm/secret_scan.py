"""Find secrets by fixed patterns and a small character network.

Patterns catch assignments to names such as ``password``, access keys and long
hexadecimal strings. Every other token of six or more characters is a candidate: a
convolutional network reads its characters and those around it and decides whether
it looks like the secrets that the patterns found. The network is trained on labelled
findings, its output is calibrated, and its threshold keeps a stated share of known
secrets.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store

KINDS = ("assign", "access", "hex", "learned")
#: Findings that the network is trained on at most.
SAMPLE_FINDINGS = 6_000
#: Share of held-back known secrets that the threshold must catch.
RECALL = 0.98
#: Share of ordinary tokens taken for secrets from which training gives a warning.
MANY_FALSE_POSITIVES = 0.02
#: Characters that the network sees before, of and after a candidate.
BEFORE, INSIDE, AFTER = 24, 56, 16
#: Blanks between texts that are read together, so that no window reaches into another text.
GAP = " " * max(BEFORE, AFTER)
#: Candidates whose windows are in memory together.
TOKENS_AT_ONCE = 4096
#: Characters of text whose candidates are found together; a longer text stands alone.
CHARACTERS_AT_ONCE = 1 << 20
#: Characters between the ordinary tokens that training takes from a text.
ORDINARY_EVERY = 200

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_=.@-]{6,}+")
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_IN_TOKEN = np.array([_CANDIDATE.fullmatch(chr(code) * 6) is not None for code in range(128)])

Span = tuple[int, str, int]

log = logging.getLogger(__name__)


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end (in code points) of what the fixed patterns find."""
    lowered = text.lower()
    named = any(name in lowered for name in _NAMES)
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if named else []
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of 6 or more characters: keys, but also words, addresses and numbers."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping stretches of at most INSIDE characters that cover a token up to its end."""
    if end - start <= INSIDE:
        return [(start, end)]
    return [(at, at + INSIDE) for at in [*range(start, end - INSIDE, INSIDE // 2), end - INSIDE]]


def overlapping(tokens: np.ndarray | list[tuple[int, int]], known: list[Span]) -> np.ndarray:
    """Whether each token overlaps any of the ``known`` spans, found by search rather than by comparing all."""
    if not len(known) or not len(tokens):
        return np.zeros(len(tokens), bool)
    starts, ends = np.array(sorted((start, end) for start, _, end in known)).T
    start, end = np.asarray(tokens).T
    before = np.searchsorted(starts, end)
    return (before > 0) & (np.maximum.accumulate(ends)[before - 1] > start)


def character_codes(text: str) -> np.ndarray:
    """Codes of a text's characters (0 to 127), with blanks around it for the windows at its edges."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127).astype(np.uint8)
    return np.pad(codes, (BEFORE, INSIDE + AFTER), constant_values=32)


def coded_candidates(codes: np.ndarray) -> np.ndarray:
    """Start and end of each candidate, as ``candidates`` gives them, from the codes of a text."""
    edges = np.flatnonzero(np.diff(_IN_TOKEN[codes])) + 1 - BEFORE
    spans = edges.reshape(-1, 2)  # blanks at both ends: every token that starts also ends
    return spans[spans[:, 1] - spans[:, 0] >= 6]


def windows(codes: np.ndarray, spans: np.ndarray | list[tuple[int, int]]) -> np.ndarray:
    """Codes of each piece's characters (0 to 127) and of those around it (128 to 255)."""
    start, end = np.array(spans, np.int64).reshape(-1, 2).T + BEFORE
    stretch = np.lib.stride_tricks.sliding_window_view
    rows = np.empty((len(start), BEFORE + INSIDE + AFTER), np.uint8)
    rows[:, : BEFORE + INSIDE] = stretch(codes, BEFORE + INSIDE)[start - BEFORE]
    rows[:, BEFORE + INSIDE :] = stretch(codes, AFTER)[end]
    rows[:, BEFORE : BEFORE + INSIDE][np.arange(INSIDE, dtype=np.uint8) >= (end - start).astype(np.uint8)[:, None]] = 32
    rows[:, :BEFORE] += 128
    rows[:, BEFORE + INSIDE :] += 128
    return rows


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of a single piece of at most INSIDE characters and of those around it."""
    near = max(0, start - BEFORE)
    return windows(character_codes(text[near : end + AFTER]), [(start - near, end - near)])[0]


def separate_windows(findings: list[tuple[str, int, int]]) -> np.ndarray:
    """What ``window`` gives for each text, start and end, made for all of them at once."""
    begins = np.cumsum([0, *(len(text) + len(GAP) for text, _, _ in findings)])[:-1]
    spans = np.array([(start, end) for _, start, end in findings], np.int64).reshape(-1, 2)
    return windows(character_codes(GAP.join(text for text, _, _ in findings)), spans + begins[:, None])


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, maximum over positions, logistic output, and its calibration."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0
    #: Share of the held-back findings that are no secrets but reach the threshold.
    false_positives: float = 0.0

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds for rows of codes, with what the training step needs again."""
        span = self.filters.shape[0] // self.embedding.shape[1]
        embedded = self.embedding[codes]
        stretches = np.lib.stride_tricks.sliding_window_view(embedded, span, axis=1).transpose(0, 1, 3, 2)
        stretches = stretches.reshape(len(codes), -1, self.filters.shape[0])
        active = stretches @ self.filters + self.filter_bias
        best = active.argmax(1)
        pooled = np.maximum(np.take_along_axis(active, best[:, None], 1)[:, 0], 0)
        return pooled @ self.output + self.output_bias[0], stretches, best, pooled

    def tables(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What each code adds to each filter at each place of it, and each pair of codes at two neighbouring places."""
        size = self.embedding.shape[1]
        shares = [(self.embedding @ self.filters[i : i + size]).astype(np.float32) for i in range(0, len(self.filters), size)]
        pairs = [(first[:, None] + second).reshape(-1, first.shape[1]) for first, second in zip(shares[::2], shares[1::2])]
        return shares, pairs

    def probability(self, codes: np.ndarray, tables: tuple[list[np.ndarray], list[np.ndarray]] | None = None) -> np.ndarray:
        """Calibrated probability that each candidate is a secret. Calls for many candidates can share the ``tables``."""
        if not len(codes):
            return np.zeros(0)
        # Sums of what the codes add equal the convolution.
        shares, pairs = tables or self.tables()
        last = shares[-1] if len(shares) % 2 else None
        best = np.empty((len(codes), len(self.output)), np.float32)
        lengths = ((codes[:, BEFORE : BEFORE + INSIDE] != 32) * np.arange(1, INSIDE + 1, dtype=np.uint8)).max(1)
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(codes), 64):
            batch = order[at : at + 64]
            # Of the blanks after short tokens, as many as a filter is wide give all that more of them would.
            filled = min(BEFORE + int(lengths[batch[-1]]) + len(shares), BEFORE + INSIDE)
            rows = np.concatenate([codes[batch, :filled], codes[batch, BEFORE + INSIDE :]], axis=1).T.astype(np.intp)
            width = len(rows) - len(shares) + 1
            couples = rows[:-1] * 256 + rows[1:]
            active = pairs[0].take(couples[:width], axis=0)
            for place, table in enumerate(pairs[1:], 1):
                active += table.take(couples[2 * place : 2 * place + width], axis=0)
            if last is not None:
                active += last.take(rows[-width:], axis=0)
            best[batch] = active.max(0)
        logits = np.maximum(best + self.filter_bias, 0) @ self.output + self.output_bias[0]
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -40, 40)))


def fit_network(codes: np.ndarray, labels: np.ndarray, epochs: int = 6, recall: float = RECALL) -> CharacterNetwork:
    """Train with Adam on four fifths of the findings; calibrate and set the threshold on the rest.

    Findings of one kind only teach nothing: the network then adds no span.
    """
    random = np.random.default_rng(5)
    size, span, count = 8, 5, 24
    net = CharacterNetwork(
        random.normal(0, 0.5, (256, size)),
        random.normal(0, 0.2, (size * span, count)),
        np.zeros(count),
        random.normal(0, 0.3, count),
        np.zeros(1),
    )
    if min(labels.sum(), (1 - labels).sum()) < 5:
        return net
    order = random.permutation(len(labels))
    kinds = [order[labels[order] == label] for label in (0, 1)]
    held, used = (np.concatenate(part) for part in zip(*((rows[: len(rows) // 5], rows[len(rows) // 5 :]) for rows in kinds)))
    weights = [net.embedding, net.filters, net.filter_bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        used = random.permutation(used)
        for start in range(0, len(used), 64):
            rows = used[start : start + 64]
            step += 1
            for w, slope, a, b in zip(weights, _slopes(net, codes[rows], labels[rows]), first, second):
                a += 0.1 * (slope - a)
                b += 0.01 * (slope**2 - b)
                w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return _calibrated(net, codes[held], labels[held], recall)


def _slopes(net: CharacterNetwork, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    logits, stretches, best, pooled = net.forward(codes)
    error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels) / len(labels)
    to_pooled = error[:, None] * net.output * (pooled > 0)
    chosen = np.take_along_axis(stretches, best[:, :, None], 1)
    to_filters = np.einsum("nf,nfk->kf", to_pooled, chosen)
    size = net.embedding.shape[1]
    to_chosen = (to_pooled[:, :, None] * net.filters.T).reshape(*best.shape, -1, size)
    places = best[:, :, None] + np.arange(to_chosen.shape[2])
    to_embedding = np.zeros_like(net.embedding)
    np.add.at(to_embedding, codes[np.arange(len(codes))[:, None, None], places], to_chosen)
    return [to_embedding, to_filters, to_pooled.sum(0), error @ pooled, np.array([error.sum()])]


def _calibrated(net: CharacterNetwork, codes: np.ndarray, labels: np.ndarray, recall: float) -> CharacterNetwork:
    """Fit scale and shift of the log-odds, then the highest threshold that keeps ``recall``."""
    logits = net.forward(codes)[0]
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -40, 40))) - labels
        net.scale -= 0.05 * float((error * logits).mean())
        net.shift -= 0.05 * float(error.mean())
    chances = net.probability(codes)
    known = np.sort(chances[labels == 1])
    net.threshold = float(known[int((1 - recall) * len(known))])
    net.false_positives = float(np.mean(chances[labels == 0] >= net.threshold))
    return net


def ordinary_tokens(text: str) -> list[tuple[int, int]]:
    """Candidates spread over a whole text, one in about ORDINARY_EVERY characters."""
    found, at = [], xxhash.xxh3_64_intdigest(text.encode()) % ORDINARY_EVERY
    while at < len(text) and (match := _CANDIDATE.search(text, at)):
        found.append(match.span())
        at = match.end() + ORDINARY_EVERY
    return found


def labelled_findings(documents: DataFrame, most: int) -> DataFrame:
    """Candidates of all texts with a label: 1 if a fixed pattern covers the token.

    Every text is searched for secrets; of its ordinary tokens some are taken, at
    even distances. Each task passes on the findings of either label with the
    smallest hashes (``rank``), at least ``most`` if it has them. A secret's own
    name, such as ``password``, would give the answer away, so the context before
    half of the positive tokens is blanked.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bounds = ({}, {}), [1 << 63, 1 << 63]
        for batch in batches:
            for text in batch.column("text").to_pylist():
                text = text or ""
                known = pattern_spans(text)
                tokens = [*ordinary_tokens(text), *(candidates(text) if known else ())]
                values = [(max(a, b - len(re.split(r"[\s\"'=:]", text[a:b])[-1])), b) for a, _, b in known]
                parts = list({piece for token in (*tokens, *values) for piece in pieces(*token)})
                for (start, end), secret in zip(parts, overlapping(parts, known).tolist()):
                    near = max(0, start - BEFORE)
                    context = text[near : end + AFTER]
                    rank = xxhash.xxh3_64_intdigest(context.encode()) >> 1
                    if rank >= bounds[secret]:
                        continue
                    found = kept[secret]
                    found[rank] = context, start - near, end - near
                    if len(found) > 2 * most:
                        bounds[secret] = sorted(found)[most]
                        for late in [r for r in found if r >= bounds[secret]]:
                            del found[late]
        for label, found in enumerate(kept):
            rows = separate_windows(list(found.values()))
            if label:
                rows[np.fromiter(found, np.int64, len(found)) % 2 == 1, :BEFORE] = 128 + 32
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found, pa.int64()), pa.array([row.tobytes() for row in rows], pa.binary()),
                    pa.array([float(label)] * len(found), pa.float64()),
                ],
                ["rank", "codes", "label"],
            )

    return documents.select("text").mapInArrow(find, "rank long, codes binary, label double")


def train(documents: DataFrame) -> CharacterNetwork:
    """Search all documents and train on a bounded number of findings: those with the smallest hashes."""
    half = SAMPLE_FINDINGS // 2
    found = store(labelled_findings(documents, half), "findings")
    rows = [
        row
        for label in (0, 1)
        for row in found.where(F.col("label") == label).distinct().orderBy("rank", "codes").limit(half).collect()
    ]
    codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)
    network = fit_network(codes, np.array([r["label"] for r in rows], float))
    log.info("threshold %.3f; %.1f %% of held-back ordinary tokens reach it", network.threshold, 100 * network.false_positives)
    if network.false_positives > MANY_FALSE_POSITIVES:
        log.warning("%.0f %% of ordinary tokens will be taken for secrets", 100 * network.false_positives)
    return network


def likely_tokens(codes: np.ndarray, known: list[Span], network: CharacterNetwork) -> np.ndarray:
    """Start and end of the candidates that the network takes for secrets, without those that a known span covers."""
    tokens = coded_candidates(codes)
    tokens = tokens[~overlapping(tokens, known)]
    likely = np.zeros(len(tokens), bool)
    long = tokens[:, 1] - tokens[:, 0] > INSIDE
    tables = network.tables()
    for at in range(0, len(tokens), TOKENS_AT_ONCE):
        owners = np.arange(at, min(at + TOKENS_AT_ONCE, len(tokens)))
        parts = tokens[owners]
        if long[owners].any():
            cut = [(owner, *piece) for owner in owners for piece in pieces(*tokens[owner].tolist())]
            owners, parts = np.array(cut)[:, 0], np.array(cut)[:, 1:]
        likely[owners[network.probability(windows(codes, parts), tables) >= network.threshold]] = True
    return tokens[likely]


def find_secrets(texts: list[str | None], network: CharacterNetwork) -> list[list[Span]]:
    """Sorted spans of each text: those of the patterns and the candidates the network adds.

    Texts are read together up to CHARACTERS_AT_ONCE, with blanks between them as at
    the edges of a single one, so that the spans don't depend on the other texts.
    """
    texts = [text or "" for text in texts]
    spans = [pattern_spans(text) for text in texts]
    begins = np.cumsum([0, *(len(text) + len(GAP) for text in texts)])
    groups = np.flatnonzero(np.diff(begins[:-1] // CHARACTERS_AT_ONCE, prepend=-1))
    for first, end in zip(groups, [*groups[1:], len(texts)]):
        places = begins[first:end] - begins[first]
        known = [(at + a, kind, at + b) for at, found in zip(places.tolist(), spans[first:end]) for a, kind, b in found]
        likely = likely_tokens(character_codes(GAP.join(texts[first:end])), known, network)
        owners = np.searchsorted(places, likely[:, 0], side="right") - 1
        for owner, (a, b) in zip(owners.tolist(), (likely - places[owners, None]).tolist()):
            spans[first + owner].append((a, "learned", b))
    return [sorted(found, key=lambda s: (s[0], KINDS.index(s[1]))) for found in spans]


def scan_secrets(documents: DataFrame, network: CharacterNetwork) -> DataFrame:
    """doc_id and ``spans`` (array of kind, start, end) of every whole text.

    Spans are ordered by start, then kind; ends are exclusive, in code points. A
    null text has none; repeated rows are each scanned; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(columns: dict) -> dict:
        found = find_secrets(columns["text"], shared.value)
        spans = [[{"kind": k, "start": a, "end": b} for a, k, b in row] for row in found]
        return {"doc_id": columns["doc_id"], "spans": spans}

    return map_rows(
        documents.select("doc_id", "text"), scan, f"doc_id {kind}, spans array<struct<kind string, start int, end int>>"
    )


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """Replace every span by ``mark``; spans that touch or overlap share one."""
    parts, done = [], -1
    for start, _, end in spans:
        if start > done:
            parts += [text[max(done, 0) : start], mark]
        done = max(done, end)
    return "".join([*parts, text[max(done, 0) :]])


def redact_secrets(documents: DataFrame, network: CharacterNetwork) -> DataFrame:
    """All rows of ``documents`` with secrets in ``text`` masked and ``n_chars``, if present, counted anew."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def clean(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = find_secrets(texts, shared.value)
            texts = [redact(text, spans) if spans else text for text, spans in zip(texts, found)]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    cleaned = documents.mapInArrow(clean, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return cleaned
