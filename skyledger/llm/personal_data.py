"""Personal data in text: e-mail addresses, network addresses, payment cards and phone numbers.

Exact patterns find data in its usual form.  A character tagger (a bidirectional LSTM whose tags are tied by a
conditional random field) learns from such spans, and from the same data written differently, and adds what the
patterns miss.  Text is tagged in windows that overlap by half; each character takes its tag from the window in which
it stands nearest the middle, and spans are read from the joined tags.  All four kinds need a digit or an at sign, so windows
without either are not tagged; an address whose at sign is tagged is followed to both ends, however far they are from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.tagger import Tagger
from skyledger.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
#: The tagger is trained on the spans of about so many documents, drawn at random among those with personal data.
TRAINING_DOCUMENTS = 600
#: And on so many windows of each text, drawn at random from all of it.
TRAINING_WINDOWS = 12
WINDOW, STRIDE = 64, 32
Span = tuple[int, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_AFTER_AT = re.compile(r"(?: *[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?: ?[0-9]|-[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: int, found: str) -> bool:
    if KINDS[kind] == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = _digits(found)
    if KINDS[kind] == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] == "email" or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that match the exact patterns, leftmost first and without overlap in each kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:  # a search from each at sign, as a plain pattern would try every start of a long word
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((0, start, host.end()))
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign; the first may begin before the text."""
    cells = {m.start() // STRIDE for m in _ANCHOR.finditer(text)}
    return sorted({cell + step for cell in cells for step in (-1, 0)})


def _cut(text: str, cell: int) -> str:
    start = cell * STRIDE
    return (" " * -start + text[:start + WINDOW] if start < 0 else text[start:start + WINDOW]).ljust(WINDOW)


def _rewritten(kind: int, found: str, choice: int) -> str:
    """The same kind of data in a form that the exact patterns miss."""
    digits = _digits(found)
    if kind == 0:
        return found.replace("@", (" @ ", "@ ", " @")[choice % 3])
    if kind == 1:
        return found.replace(".", (" . ", ". ", "[.]")[choice % 3])
    if kind == 2:
        return (".", "  ", "/")[choice % 3].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return (f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}", f"00{digits}")[choice % 3]


def _draw(cells: list[int], marks: np.ndarray, size: int, seed: tuple[int, int]) -> list[int]:
    """At most `size` windows at random from the whole text; up to two thirds of them are windows with spans, if there are any."""
    if len(cells) <= size:
        return cells
    cells = np.random.default_rng(seed).permutation(cells).tolist()
    spans = [cell for cell in cells if marks[max(cell * STRIDE, 0):cell * STRIDE + WINDOW].any()][:-(-2 * size // 3)]
    taken = set(spans)
    return (spans + [cell for cell in cells if cell not in taken])[:size]


def training_windows(texts: list[str], windows_per_text: int = TRAINING_WINDOWS) -> tuple[list[str], np.ndarray]:
    """Windows of texts with a tag for each character: 0 outside, 2k + 1 where a span of kind k begins, 2k + 2 within.

    Each text is used as it is and once more with its spans rewritten, with at most `windows_per_text` windows of either form.
    """
    windows, tags = [], []
    for number, text in enumerate(texts):
        for form in range(2):
            spans = sorted(pattern_spans(text), key=lambda s: s[1])
            pieces, marks, end = [], [], 0
            for i, (kind, start, stop) in enumerate(spans):
                if start < end:
                    continue
                found = text[start:stop] if not form else _rewritten(kind, text[start:stop], number + i)
                pieces += [text[end:start], found]
                marks += [0] * (start - end) + [2 * kind + 1] + [2 * kind + 2] * (len(found) - 1)
                end = stop
            changed = "".join(pieces) + text[end:]
            marks = np.array(marks + [0] * (len(text) - end), np.int64)
            for cell in _draw(_windows(changed), marks, windows_per_text, (number, form)):
                start = cell * STRIDE
                tag = np.zeros(WINDOW, np.int64)
                own = marks[max(start, 0):start + WINDOW]
                tag[max(-start, 0):max(-start, 0) + len(own)] = own
                windows.append(_cut(changed, cell))
                tags.append(tag)
    return windows, np.array(tags, np.int64).reshape(len(windows), WINDOW)


def _plausible(kind: int, found: str) -> bool:
    digits = len(_digits(found))
    if KINDS[kind] == "email":
        return "@" in found[1:-1] and "." in found
    if KINDS[kind] == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in parts)
    if KINDS[kind] == "card":
        return 16 <= digits <= 19 and passes_luhn(_digits(found))
    return 10 <= digits <= 15 and re.fullmatch(r"[0-9(+][0-9 ().+-]*[0-9]", found) is not None


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The address of a tagged at sign: all of the name before it and of the host after it, also where spaces stand between."""
    first, last = text.find("@", start, end), text.rfind("@", start, end)
    if first < 0:
        return start, end
    while first > 0 and text[first - 1] == " ":
        first -= 1
    while first > 0 and _LOCAL.match(text[first - 1]):
        first -= 1
    return first, _AFTER_AT.match(text, last + 1).end()


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    cells = [(i, cell) for i, text in enumerate(texts) for cell in _windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    middle = slice(WINDOW // 4, WINDOW // 4 + STRIDE)
    open_text, open_kind, start, end = -1, -1, 0, 0

    def close() -> None:
        if open_kind < 0:
            return
        text, own = texts[open_text], found[open_text]
        first, last = _whole_address(text, start, end) if KINDS[open_kind] == "email" else (start, end)
        if not _plausible(open_kind, text[first:last]) or KINDS[open_kind] != "email" and own and own[-1][2] > first:
            return
        while own and own[-1][2] > first:  # what was found inside the address is part of it
            _, before, after = own.pop()
            first, last = min(first, before), max(last, after)
        own.append((open_kind, first, last))

    for first in range(0, len(cells), 1024):
        part = cells[first:first + 1024]
        tags = tagger.decode([_cut(texts[i], cell) for i, cell in part])[:, middle]
        for (i, cell), row in zip(part, tags):
            for place in np.flatnonzero(row).tolist():
                position, tag = cell * STRIDE + WINDOW // 4 + place, int(row[place])
                if position < 0 or position >= len(texts[i]):
                    continue
                kind = (tag - 1) // 2
                if i == open_text and kind == open_kind and position == end and tag % 2 == 0:
                    end += 1
                else:
                    close()
                    open_text, open_kind, start, end = i, kind, position, position + 1
    close()
    return found


def all_spans(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and these with the tagger's spans that overlap none of them."""
    base = [sorted(pattern_spans(text)) for text in texts]
    if tagger is None:
        return base, base
    more = tagged_spans(texts, tagger)
    joined = [sorted(own + [s for s in new if all(s[2] <= b[1] or b[2] <= s[1] for b in own)]) for own, new in zip(base, more)]
    return base, joined


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows, tags = training_windows(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(list(tags), pa.list_(pa.int64()))], names=["window", "tags"])


def train_tagger(docs: DataFrame, text: str = "text", documents: int = TRAINING_DOCUMENTS) -> Tagger | None:
    """Train on the pattern spans of about `documents` random texts that hold personal data; None if there are none."""
    holding = docs.select(text).where(F.col(text).rlike(r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]|[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}|\+[0-9]"))
    total = holding.count()
    if not total:
        return None
    # Windows are cut where the texts are, so very long texts are never gathered.
    cut = holding.sample(min(1.0, documents / total), seed=23).mapInArrow(_window_batches, "window string, tags array<long>").toArrow()
    tags = np.array(cut.column("tags").to_pylist(), np.int64).reshape(len(cut), WINDOW)
    if not tags.any():
        return None
    return Tagger(2 * len(KINDS) + 1).fit(cut.column("window").to_pylist(), tags)


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))


def _finder(shared: Broadcast):
    @F.arrow_udf(T.StructType().add("base", _SPANS).add("all", _SPANS))
    def find(texts: pa.Array) -> pa.Array:
        columns: tuple[list, list] = ([], [])
        for first in range(0, len(texts), 256):
            for column, spans in zip(columns, all_spans([x or "" for x in texts.slice(first, 256).to_pylist()], shared.value)):
                column += [[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in own] for own in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(c, kind) for c in columns], names=["base", "all"])

    return find


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text", into: str = "personal") -> DataFrame:
    """Add a struct `into` (it replaces a column of that name) with the spans of personal data in each whole text.

    `base` has the spans of the exact patterns, `all` these and the tagger's; both are sorted by kind and place.
    Places count characters and the end is exclusive.  NULL text has no spans.
    """
    return docs.withColumn(into, _finder(docs.sparkSession.sparkContext.broadcast(tagger))(F.col(text)))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    listed = {side: F.array_join(F.transform(F.col(f"personal.{side}"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
              for side in ("base", "all")}
    kinds = F.transform(F.col("personal.base"), lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed["base"], 256).alias("base_sha256"), listed["all"].alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with each span of personal data replaced by its kind in angle brackets; `n_chars`, if there, follows."""
    column = "__personal"
    found = find_personal_data(docs, train_tagger(docs, text), text, column)
    ordered = F.array_sort(F.transform(F.col(f"{column}.all"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))
    masked = F.aggregate(ordered, begin, lambda made, s: F.when(s["start"] < made["end"], made).otherwise(F.struct(
        F.concat(made["done"], F.substring(F.col(text), made["end"] + 1, s["start"] - made["end"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"),
        s["end"].alias("end"))))
    rest = F.concat(masked["done"], F.substring(F.col(text), masked["end"] + 1, F.length(text)))
    changed = found.withColumn(text, F.when(F.size(ordered) > 0, rest).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size(ordered) > 0, F.length(text).cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)
