"""Personal data in documents: fixed patterns, and a tagger that finds other spellings.

Patterns find the usual spellings of e-mail addresses, IP addresses, payment cards and phone
numbers. Their finds in a sample of the documents, as they stand and respelled, are the
labelled spans on which a character-level BiLSTM-CRF is trained. It reads every stretch of
text that holds a digit or an at sign, in overlapping windows, whose labels are joined where a span
runs on; what they propose is reconciled over the whole document, and spans are added where no
pattern found one.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from skyledger.llm.char_tagger import CharTagger, encode
from skyledger.llm.text import read_table

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 96, 48
SAMPLE = 2_000             # most documents that the tagger is trained on

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A match can only begin where its first run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]| at |\(at\)|\[at\]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
                for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: kind by kind, in order, without overlap inside a kind."""
    out: list[Span] = []
    last = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _NAME:
                start -= 1
            if start < m.start():
                out.append(("email", start, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                out.append(("phone", m.start(), m.end()))
    return out


def plausible(kind: str, text: str) -> bool:
    """Whether a proposed span could be of its kind at all."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.fullmatch(
            r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]| at ) ?[\w-]+(?:(?:\.| dot |\(dot\)|\[dot\])[\w-]+)+", text))
    if kind == "ip":
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    if not re.fullmatch(r"[0-9+(][0-9 ().+/-]*[0-9]", text):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and bool(re.search(r"[0-9][ ().+/-]+[0-9]", text))


def _respelled(kind: str, text: str, rng: random.Random) -> str:
    """The same value as people also write it."""
    digits = _digits(text)
    if kind == "email":
        name, _, host = text.partition("@")
        return name + rng.choice([" at ", " (at) ", "[at]", " @ "]) + host
    if kind == "card":
        gap = rng.choice([".", " ", "-", "/", ""])
        return gap.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone" and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits[:-10]} {a} {b} {c}"])
    return text


def _lengthened(address: str, rng: random.Random) -> str:
    """An e-mail address with further names and host parts, as large institutions have them."""
    name, _, host = address.partition("@")
    part = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 12)))
    return ".".join([part() for _ in range(rng.randint(0, 2))] + [name]) + "@" + ".".join(
        [part() for _ in range(rng.randint(1, 6))] + [host])


def _other_number(rng: random.Random) -> str:
    """Digits that aren't personal data, for the tagger to leave alone."""
    n = rng.randint
    return rng.choice([
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 99)}.{n(0, 9)}", f"{n(1, 999):,}",
        f"{n(10 ** 5, 10 ** 7):,}", f"v{n(0, 9)}.{n(0, 20)}.{n(0, 9)}", f"{rng.getrandbits(72):018x}",
        f"{n(0, 23)}:{n(0, 59):02}", f"{n(1000, 99999)}", "@" + "".join(rng.choices("abcdefgh", k=6))])


def training_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows from what the patterns find in ``texts``."""
    rng, chars, labels = random.Random(seed), [], []

    def add(before: str, value: str, after: str, kind: str | None) -> None:
        room = WINDOW - len(value)
        if room > 0:
            lead = rng.randint(0, min(room, len(before)))
            keep(before[len(before) - lead:] + value + after[:room - lead], lead, len(value), kind)

    def add_cut(before: str, value: str, after: str, kind: str) -> None:
        """A window that may begin or end inside the value."""
        line = before + value + after
        start = rng.randint(max(0, len(before) - WINDOW // 2), len(before) + len(value) // 2)
        keep(line[start:start + WINDOW], len(before) - start, len(value), kind)

    def keep(line: str, lead: int, length: int, kind: str | None) -> None:
        truth = np.zeros(WINDOW, np.int64)
        if kind:
            first = 1 + 2 * KINDS.index(kind)
            truth[max(0, lead):lead + length] = first + 1
            if lead >= 0:
                truth[lead] = first
        chars.append(np.pad(encode(line), (0, WINDOW - len(line))))
        labels.append(truth)

    for text in texts:
        spans = pattern_spans(text)
        for kind, start, end in spans:
            value = text[start:end]
            # Words next to it, but no other value that would need a label of its own.
            before = re.split(r"[^\s]*[0-9@+][^\s]*", text[max(0, start - WINDOW):start])[-1]
            after = re.split(r"[^\s]*[0-9@+(][^\s]*", text[end:end + WINDOW])[0]
            add(before, value, after, kind)
            add(before, _respelled(kind, value, rng), after, kind)
            add(before, _other_number(rng), after, None)
            for _ in range(4 if kind == "email" else 0):
                add_cut(before, _respelled(kind, _lengthened(value, rng), rng), after, kind)
    return (np.stack(chars), np.stack(labels)) if chars else (
        np.empty((0, WINDOW), np.int64), np.empty((0, WINDOW), np.int64))


def train_tagger(docs: DataFrame, most: int = SAMPLE) -> CharTagger | None:
    """Train on up to ``most`` documents in which the patterns' first signs occur, the first
    ones in the order of a hash of their text. None if they hold no personal data."""
    signs = docs.where(F.col("text").rlike(r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9]|[0-9]{13}|\.[0-9]+\.[0-9]"))
    rows = signs.select(F.xxhash64("text").alias("at"), F.expr(
        # Only the surroundings of digits and at signs go to the driver.
        r"array_join(regexp_extract_all(text, r'(?s).{0,60}(?:@|[0-9]{4}|\+[0-9]|[0-9]\.[0-9]).{0,60}', 0), '\n')")
        .alias("text")).distinct().orderBy("at", "text").limit(most).collect()
    chars, labels = training_windows([r.text for r in rows])
    if not len(chars):
        return None
    tagger = CharTagger(1 + 2 * len(KINDS))
    tagger.fit(chars, labels)
    return tagger


def _windows(text: str) -> list[int]:
    """Starts of the windows that may hold personal data: any that has a digit or at sign."""
    return sorted({start for m in _HINT.finditer(text)
                   for i in (m.start() // STRIDE, m.start() // STRIDE - 1)
                   if 0 <= (start := i * STRIDE)})


def _joined(lines: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
    """Number of the kind, start and end of each span over the windows of one text (labels by
    start). Where two windows overlap, each character's label is from the one it lies deeper in."""
    out: list[tuple[int, int, int]] = []
    for start in sorted(lines):
        line = (lines[start] + 1) // 2
        first = (WINDOW - STRIDE) // 2 if start - STRIDE in lines else 0
        last = (WINDOW + STRIDE) // 2 if start + STRIDE in lines else WINDOW
        line = line[first:last]
        edges = np.flatnonzero(np.diff(line, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            if kind := int(line[a]):
                span = (kind - 1, int(start + first + a), int(start + first + b))
                if out and out[-1][0] == span[0] and out[-1][2] == span[1]:
                    span = (span[0], out.pop()[1], span[2])
                out.append(span)
    return out


def tagger_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[float, Span]]]:
    """Per text, the spans that the tagger proposes, with how far inside its window each lies
    (0 at the edge, 1 in the middle). Windows of all texts are read together. Spans too long to
    lie whole in some window for certain are also joined from the labels of several."""
    out: list[list[tuple[float, Span]]] = [[] for _ in texts]
    lines: list[dict[int, np.ndarray]] = [{} for _ in texts]
    at = [(i, start) for i, text in enumerate(texts) for start in _windows(text)]
    while at:
        further = set()  # windows into which a span runs on
        for k in range(0, len(at), 512):
            part = at[k:k + 512]
            codes = [encode(texts[i][s:s + WINDOW]) for i, s in part]
            labels = tagger.decode(np.stack([np.pad(c, (0, WINDOW - len(c))) for c in codes]))
            for (i, start), line, code in zip(part, labels, codes):
                if not line.any():
                    lines[i][start] = line[:0]
                    continue
                lines[i][start] = line[:len(code)].astype(np.int8)
                if line[0] and start:
                    further.add((i, start - STRIDE))
                if line[-1] and start + WINDOW < len(texts[i]):
                    further.add((i, start + STRIDE))
                for first in np.flatnonzero(line % 2 == 1):
                    end = first + 1
                    while end < len(code) and line[end] == line[first] + 1:
                        end += 1
                    depth = min(first, WINDOW - end) / (WINDOW / 2)
                    out[i].append((depth, (KINDS[line[first] // 2], int(start + first), int(start + end))))
        at = sorted((i, start) for i, start in further if start not in lines[i])
    for spans, found in zip(out, lines):
        spans += [(0.0, (KINDS[kind], start, end)) for kind, start, end in _joined(found)
                  if end - start > STRIDE]
    return out


def reconciled(text: str, base: list[Span], proposed: list[tuple[float, Span]]) -> list[Span]:
    """The pattern spans, and the proposals that overlap none of them: first those that a window
    may show only in part, the longest first, so that none of their parts is taken for the whole;
    then the one seen from the middle of its window first, longer ones before shorter."""
    spans = list(base)
    taken = sorted((start, end) for _, start, end in base)
    inside = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    order = lambda p: (min(0, STRIDE - (p[1][2] - p[1][1])), -p[0], p[1][1] - p[1][2], p[1])
    for _, (kind, start, end) in sorted(proposed, key=order):
        whole = not inside(start) and not inside(end)
        if whole and plausible(kind, text[start:end]) and not any(
                a < end and start < b for a, b in taken):
            taken.append((start, end))
            spans.append((kind, start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with ``personal_data``, an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``by_pattern``, by kind and start. Empty for NULL texts. An input column of
    that name gives way."""
    span = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")
                     .add("by_pattern", "boolean"))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("by_pattern", pa.bool_())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = [t or "" for t in part.column(part.schema.get_field_index("text")).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = tagger_spans(texts, tagger) if tagger else [[] for _ in texts]
                found = [[{"kind": s[0], "start": s[1], "end": s[2], "by_pattern": s in b}
                          for s in reconciled(t, b, m)] for t, b, m in zip(texts, base, more)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, arrow)], [*part.schema.names, "personal_data"])

    rows = docs.drop("personal_data")
    return rows.mapInArrow(read, StructType([*rows.schema, StructField("personal_data", span)]))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many values of each kind the patterns find, a checksum of where, and
    all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs)).drop("text")
    base = F.filter("personal_data", lambda s: s["by_pattern"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))
