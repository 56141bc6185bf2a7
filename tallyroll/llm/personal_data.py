"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Fixed rules find the plain forms.  A semi-Markov conditional random field adds what they miss:
it scores whole candidate segments (their shape, digits, checksum) instead of single tokens, and
dynamic programming over all segments that can be one entity chooses boundaries and kinds together.  It
is trained on what the rules find in a bounded sample, written in other styles as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.spans import text_parts
from tallyroll.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Passages that the model learns from, at most.
SAMPLE_PASSAGES = 600
#: Characters of a passage that the model learns from, at most.
SAMPLE_CHARS = 640
#: Segments that are scored at once.
_BATCH = 4096
#: Digits in a number, at most.  Only an IP address, of seven tokens, can have more: leading zeros.
MOST_DIGITS = 19
_IP_TOKENS = 7
#: How much likelier than no entity a segment must be (natural logarithm of the odds).
MARGIN = 3.0

_ADDRESS_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits: it would have begun with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile("[0-9@]")

#: Where entities in any style may stand: numbers of seven digits or more, to the last of a row of
#: them (possessive, so that no length exhausts the stack), and addresses.
PASSAGE = (
    r"[+(]?[0-9](?:[ ().+-]{0,3}[0-9]){6,}+"
    r"|[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63}(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}"
)
_PASSAGE = re.compile(PASSAGE)
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
_AT = re.compile(r"@|[(\[]at[)\]]")
_NEXT_LABEL = re.compile(r"(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _ADDRESS_SIGNS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed rules find, in order."""
    if not _ANY.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _kind_of(sign: str) -> str:
    return "edge" if not sign or sign.isspace() else "inner"


def _features(passage: str, start: int, end: int) -> list[str]:
    """What describes a whole segment of a passage."""
    segment = passage[start:end]
    digits = _digits(segment)
    runs = re.findall("[0-9]+", segment)
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", segment))
    named = "a" in shape
    features = [f"runs={'-'.join(str(len(r)) for r in runs)}" if not named else "named", f"first={shape[0]}", f"last={shape[-1]}"]
    features += [f"before={_kind_of(passage[max(start - 1, 0):start])}", f"after={_kind_of(passage[end:end + 1])}"]
    if named:
        at = _AT.search(segment)
        features.append("at and dot" if at and re.search(r"\.|[(\[]dot[)\]]", segment[at.end():]) else "no address")
        features.append("goes on" if _NEXT_LABEL.match(passage, end) else "ends")
        return features
    features += [f"digits={len(digits)}", f"signs={''.join(sorted(set(shape) - {'9'}))}"]
    if 14 <= len(digits) <= 19:
        features.append("checksum" if passes_luhn(digits) else "no checksum")
    if re.fullmatch(r"9\.9\.9\.9", shape):
        features.append("octets" if all(len(r) < 4 and int(r) < 256 for r in runs) else "no octets")
    return features


def _candidates(passage: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(first, last + 1, start, end) of every segment that can be an entity, in order of first:
    from before the at sign of an address to behind it, or a number."""
    sign = _AT.search(passage)
    at, behind = sign.span() if sign else (0, len(passage))
    digits = [b - a if passage[a].isdigit() else 0 for a, b in tokens]
    for i, (start, _) in enumerate(tokens):
        if not (passage[start].isalnum() or passage[start] in "+(" or (start < at and passage[start] in _ADDRESS_SIGNS)):
            continue
        held, number = 0, True
        for j in range(i, len(tokens)):
            first, end = tokens[j]
            held += digits[j]
            number = number and not passage[first].isalpha() and (held <= MOST_DIGITS or j - i < _IP_TOKENS)
            if not number and start >= at:
                break
            if start < at and end > behind:
                if passage[first].isalnum() or passage[first] == "-":
                    yield i, j + 1, start, end
            elif number and digits[j] and end - start >= 7:
                yield i, j + 1, start, end


def _tokens(passage: str) -> list[tuple[int, int]]:
    return [m.span() for m in _TOKEN.finditer(passage)]


class SegmentModel:
    """Weights of (feature, kind); a token outside all entities scores 0."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.weights = np.zeros((1, len(KINDS)))

    def _scores(self, passage: str, spans: list) -> np.ndarray:
        rows = [[self.place.get(f, 0) for f in _features(passage, a, b)] for _, _, a, b in spans]
        return np.array([self.weights[r].sum(axis=0) for r in rows]).reshape(-1, len(KINDS))

    def train(self, examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 12, rate: float = 0.3) -> None:
        """Raise the probability of the right segmentation of each passage, in turn."""
        ready = []
        for passage, truth in examples:
            tokens = _tokens(passage)
            n, spans = len(tokens), list(_candidates(passage, tokens))
            rows = [[self.place.setdefault(f, len(self.place) + 1) for f in _features(passage, a, b)] for _, _, a, b in spans]
            right = {(a, b): KINDS.index(kind) for kind, a, b in truth}
            if missed := right.keys() - {span[2:] for span in spans}:
                raise ValueError(f"no candidate segments for the entities at {sorted(missed)} of a passage of {len(passage)} characters")
            ready.append((n, spans, rows, right))
        self.weights = np.zeros((len(self.place) + 1, len(KINDS)))
        self.weights[1:] = -0.2
        for _ in range(rounds):
            for n, spans, rows, right in ready:
                scores = np.array([self.weights[r].sum(axis=0) for r in rows]).reshape(-1, len(KINDS))
                share = _marginals(n, spans, scores)
                for (_, _, a, b), row, own in zip(spans, rows, share):
                    step = -own
                    if (a, b) in right:
                        step = step.copy()
                        step[right[a, b]] += 1
                    if np.abs(step).max() > 1e-3:
                        self.weights[row] += rate * step
        self.weights[0] = 0

    def find(self, passage: str) -> list[tuple[str, int, int]]:
        """The best segmentation's entities."""
        if not self.place:
            return []
        tokens = _tokens(passage)
        n = len(tokens)
        # The best total up to each token, and the segment that ends there in it.
        best, back, done = [0.0] + [-np.inf] * n, [None] * (n + 1), 0
        for spans in batched(_candidates(passage, tokens), _BATCH):
            scores = self._scores(passage, spans) - MARGIN
            for span, kind, score in zip(spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
                first, end = span[:2]
                while done < first:
                    done += 1
                    if best[done - 1] >= best[done]:
                        best[done], back[done] = best[done - 1], None
                if best[first] + score > best[end]:
                    best[end], back[end] = best[first] + score, (KINDS[kind], *span)
        while done < n:
            done += 1
            if best[done - 1] >= best[done]:
                best[done], back[done] = best[done - 1], None
        found, end = [], n
        while end:
            if back[end] is None:
                end -= 1
            else:
                kind, first, _, start, stop = back[end]
                found.append((kind, start, stop))
                end = first
        return found[::-1]


def _marginals(n: int, spans: list, scores: np.ndarray) -> np.ndarray:
    """Probability of each candidate segment and kind, over all segmentations."""
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
    by_end, by_start = {}, {}
    for i, (first, end, _, _) in enumerate(spans):
        by_end.setdefault(end, []).append(i)
        by_start.setdefault(first, []).append(i)
    for end in range(1, n + 1):
        ahead[end] = np.logaddexp.reduce([ahead[end - 1], *(ahead[spans[i][0]] + whole[i] for i in by_end.get(end, ()))])
    for first in range(n - 1, -1, -1):
        behind[first] = np.logaddexp.reduce([behind[first + 1], *(behind[spans[i][1]] + whole[i] for i in by_start.get(first, ()))])
    around = np.array([ahead[first] + behind[end] for first, end, _, _ in spans])
    return np.exp(around[:, None] + scores - ahead[n]) if len(spans) else scores


def _restyled(kind: str, entity: str) -> list[tuple[str, bool]]:
    """The entity as others write it, and near misses; True where it still is one."""
    digits = "".join(map(str, _digits(entity)))
    if kind == "email":
        name, _, domain = entity.partition("@")
        return [(f"{name} (at) {domain}", True), (f"{name} [at] {domain.replace('.', ' [dot] ')}", True)]
    if kind == "phone" and len(digits) > 10:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [(f"({area}) {office}-{line}", True), (f"{area}-{office}-{line}", True), (digits[-10:], False), (f"{office}{line}", False)]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [(wrong, False), (digits[:9], False), (digits[:12], False)]
    if kind == "ip":
        return [(entity.replace(".", "-"), False), (f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", False)]
    return []


def learn_segments(docs: DataFrame, text_column: str = "text", passages: int = SAMPLE_PASSAGES) -> SegmentModel:
    """Train on up to ``passages`` distinct passages, chosen by hash from all documents."""
    text = F.col(text_column)
    rows = (
        docs.filter(text.rlike("[0-9@]")).select(F.explode(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))).alias("passage"))
        .filter(F.length("passage") <= SAMPLE_CHARS).distinct().orderBy(F.xxhash64("passage"), "passage").limit(passages).collect()
    )
    examples = []
    for (passage,) in rows:
        truth = plain_spans(passage)
        examples.append((passage, truth))
        if len(truth) == 1 and truth[0][1:] == (0, len(passage)):
            examples += [(other, [(truth[0][0], 0, len(other))] if holds else []) for other, holds in _restyled(truth[0][0], passage)]
    model = SegmentModel()
    model.train(examples)
    return model


def all_spans(text: str, model: SegmentModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain): what the rules find, and what the model adds beside it."""
    plain = plain_spans(text)
    found = [(*span, True) for span in plain]
    if _ANY.search(text) or "at" in text:
        held = np.array([s[1:] for s in plain], np.int64).reshape(-1, 2)
        for passage in _PASSAGE.finditer(text):
            for kind, a, b in model.find(passage[0]):
                start, end = passage.start() + a, passage.start() + b
                if not ((held[:, 0] < end) & (held[:, 1] > start)).any():
                    found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def span_finder(model: SegmentModel):
    """A column function from text to its spans; null counts as empty text."""
    fields = ["kind", "start", "end", "plain"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(fields, s)) for s in all_spans(t or "", model)] for t in texts.to_pylist()], kind)

    return find


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and spans, an array of kind, start, end (code points, end
    exclusive) and plain (whether the fixed rules found it), in order.

    Spans of one kind never overlap.  A null or empty text has none; repeated rows have the same.
    Other columns are not read.
    """
    finder = span_finder(learn_segments(docs, text_column))
    return docs.select(F.col(id_column), finder(F.col(text_column)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of what the fixed rules find,
    and all spans, those that the model adds included."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [_count(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets, and
    n_chars counted anew; of overlapping spans the first is named."""
    model = learn_segments(docs)

    def masked(text: str | None) -> str | None:
        parts, end = [], 0
        for kind, start, stop, _ in all_spans(text or "", model):
            if start >= end:
                parts += [text[end:start], f"<{kind.upper()}>"]
            end = max(end, stop)
        return "".join(parts) + text[end:] if parts else text

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(pa.array(map(masked, part), pa.string()) for part in text_parts(texts))])

    return docs.withColumn("text", mask("text")).withColumn("n_chars", F.length("text").cast("long"))
