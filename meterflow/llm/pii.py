"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain forms. Wider generators propose further spans, which may
overlap; boosted trees judge each by its format and the words before it, and those above a
threshold calibrated per kind are added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: High-recall patterns for forms that the strict ones miss: written otherwise, or next to
#: another number that the strict patterns would take for a part of it.
PROPOSALS = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b|@) ?[A-Za-z0-9-]{1,63}"
                        r"(?:(?:\.| ?(?:\(dot\)|\[dot\]|\bdot\b) ?)[A-Za-z0-9-]{2,63}){1,4}", re.I),
    "ip": re.compile(r"(?<![\w:.])(?:[0-9a-f]{1,4}:{1,2}){2,7}[0-9a-f]{1,4}(?![\w:])"
                     r"|(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?!\w)", re.I),
    "card": re.compile(r"(?<![\w.+-])(?:[0-9][\x20./_-]{0,2}){11,18}[0-9](?!\w)"),
    "card alone": re.compile(r"(?<!\w)(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3})(?!\w)"),
    "phone abroad": re.compile(r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]{3,4}){2}(?!\w)"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?!\w)"),
}
#: What every text with a span of the e-mail pattern holds.
AT = re.compile(r"@|\bat\b", re.I)
#: Words that stand before "at" and a site's name, rather than being the name in an address.
NO_NAME = re.compile(r"(?:look|see|shop|meet|read|visit|found|hosted|available|online|us|is|are|more|now|out|here) ", re.I)
CONTEXT = (
    re.compile(r"phone|tel|call|fax|mobile|cell|whatsapp|dial", re.I),
    re.compile(r"card|visa|credit|debit|account|payment", re.I),
    re.compile(r"mail|contact|write|reach", re.I),
    re.compile(r"\bip\b|host|server|address|login", re.I),
    re.compile(r"order|invoice|version|isbn|date|price|total|serial|page|chapter|part|build|since|\$|€|#", re.I),
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the plain forms as (start, number of the kind, end), in order. Per kind they
    are the leftmost matches that do not overlap; those that fail their check are dropped."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, last))
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may hold personal data in other forms; they may overlap."""
    if AT.search(text):
        yield from ((m.start(), 0, m.end()) for m in PROPOSALS["email"].finditer(text))
    if re.search("[0-9]", text):
        for name, pattern in PROPOSALS.items():
            kind = KINDS.index(name.split()[0])
            if kind:
                yield from ((m.start(), kind, m.end()) for m in pattern.finditer(text))


def span_features(text: str, start: int, kind: int, end: int) -> np.ndarray:
    """Format of the span and what stands before it."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(span)
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return np.array([kind, len(span), len(digits), len(groups), max(groups), min(groups), groups[-1],
                     luhn(digits), digits[:1] in ("3", "4", "5", "6"), "(" in span, span.count("."),
                     span.count("-"), span.count(":"), span.count("/"), span.count(" "),
                     len(set(groups)), digits[:2] in ("19", "20"), bool(NO_NAME.match(span)),
                     *[bool(c.search(before)) for c in CONTEXT]],
                    dtype=float)


def _made_up_spans(rng: np.random.Generator) -> tuple[str, int, int, int, int]:
    """A made-up sentence with one span: text, start, kind, end and whether it is personal."""
    def number(*sizes: int) -> list[str]:
        return ["".join(map(str, rng.integers(0, 10, s))) for s in sizes]

    def pick(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    kind, real = int(rng.integers(4)), int(rng.integers(2))
    name, host = pick("anna", "j.smith", "k7", "info", "maria_l"), pick("example", "mailbox", "corp", "post-1")
    cue = pick("phone ", "call me on ", "card ", "mail ", "contact ", "server ", "", "", "", "and ")
    trap = pick("order ", "version ", "invoice no. ", "pages ", "ISBN ", "total $", "build ", "date ", "")
    if kind == 0:
        end = pick("com", "org", "net", "de")
        if real:
            span = name + pick(" at ", "(at)", " [at] ", " (at) ", " @ ") + host + pick(" dot ", "(dot)", "[dot]", ".") + end
        else:
            word = pick("look", "see", "shop", "read", "found", "hosted", "available", "online", "us", "more")
            span = word + pick(" at ", " at ", " @ ") + host + f".{end}"
    elif kind == 1:
        span = (":".join(format(int(x), "x") for x in rng.integers(4096, 65536, 8)) if rng.integers(2) else
                pick("[.]", "(.)").join(map(str, rng.integers(1, 256, 4)))) if real else ":".join(number(2, 2, 2))
    elif kind == 2:
        digits = pick("4", "5", "37") + "".join(number(13))
        digits += next(str(c) for c in range(10) if luhn(digits + str(c)) == bool(real))
        span = pick(".", "/", "  ", "", " ", "-").join(re.findall(".{1,4}", digits))
    elif real:
        a, b, c = number(3, 3, 4)
        span = pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b} {c}", f"+1 ({a}) {b}-{c}",
                    f"+4{a[0]} {a} {b} {c}")
    else:
        a, b, c = number(2, 2, 2)
        span = pick(f"20{a}-0{b[0]}-1{c[0]}", f"{a}/{b}/20{c}", f"{a}.{b}", f"1{a}-1{b}", f"{a} {b} {c}", f"20{a}-20{b}")
    text = f"{pick('so', 'then', 'we saw')} {cue if real else trap}{span} {pick('today', 'and more', '.')}"
    start = text.index(span)
    return text, start, kind, start + len(span), real


@cache
def span_model(examples: int = 3000, precision: float = 0.98) -> tuple[BoostedTrees, tuple[float, ...]]:
    """Boosted trees fitted to made-up sentences, and for each kind the lowest threshold that
    reaches ``precision`` on further ones. The same on every worker."""
    rng = np.random.default_rng(5)
    rows = [_made_up_spans(rng) for _ in range(examples)]
    x, y = np.array([span_features(*r[:4]) for r in rows]), np.array([r[4] for r in rows], dtype=float)
    fit = examples * 2 // 3
    model = BoostedTrees(x[:fit], y[:fit])
    p = np.array([model.probability(r) for r in x[fit:]])
    thresholds = []
    for kind in range(len(KINDS)):
        own = x[fit:, 0] == kind
        fine = [t for t in np.linspace(0.5, 0.99, 50) if (hit := own & (p >= t)).any() and y[fit:][hit].mean() >= precision]
        thresholds.append(float(min(fine, default=1.1)))
    return model, tuple(thresholds)


def added_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Proposed spans that the model accepts and that overlap neither a plain span nor a
    likelier or longer accepted one."""
    taken = np.zeros(len(text), dtype=bool)
    for start, _, end in plain:
        taken[start:end] = True
    accepted = []
    for start, kind, end in proposed_spans(text):
        if not taken[start:end].any():
            model, thresholds = span_model()
            likely = model.probability(span_features(text, start, kind, end))
            if likely >= thresholds[kind]:
                accepted.append((-round(likely, 1), start - end, start, kind, end))
    chosen: list[tuple[int, int, int]] = []
    for _, _, start, kind, end in sorted(accepted):
        if not taken[start:end].any():
            taken[start:end] = True
            chosen.append((start, kind, end))
    return chosen


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text (``doc_id``, ``text``).

    Returns doc_id, the number of plain spans of each kind (n_email, n_ip, n_card, n_phone),
    base_sha256 (of the plain spans), spans (all of them as kind:start:end in code points, by
    start) and n_added. Null and empty texts have no spans; repeated rows each give one, and very
    long texts are read whole, in time proportional to their length. No documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                added = added_spans(text, plain)
                counts = [sum(k == kind for _, k, _ in plain) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(),
                             _joined(sorted(plain + added)), len(added)))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)]],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "spans string, n_added long")
