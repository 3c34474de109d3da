"""Find personal data by form and by context.

Addresses, card and phone numbers that have a checkable form are found by
expressions.  They are also seeds: the words before them are patterns, and a
pattern that mostly introduces known values of a kind vouches for other
identifiers after the same words, which in turn support further patterns.  An
email pattern vouches for address-like words, the others for numbers.
Spark scores this graph of patterns and values until no more are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import pieces
from spendlens.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
#: A pattern vouches for values if this share of its distinct values is trusted, and at least so many are.
CONFIDENT = 0.8
SUPPORT = 5
LEAST_DIGITS = 5
#: The longest card numbers have so many digits.
MOST_DIGITS = 19
#: A group of so many digits is a whole number: what follows after a space is not part of it.
WHOLE_DIGITS = 10

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number is only tried at its first digit: what fails there fails at the next digits too
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"[0-9](?<![0-9A-Za-z][0-9])[0-9A-Za-z._()/-]*")
# groups of digits with a space, dot, hyphen or brackets between them
_GROUPS = re.compile(r"(?:\([0-9]{1,5}\)[ .-]?)?[0-9]++(?:(?:[ .-]?\([0-9]{1,5}\)[ .-]?|[ .-])[0-9]++){0,9}(?![0-9A-Za-z])")
_LAST_GROUP = re.compile(r"[^0-9]+[0-9]+\Z")
# what stands for @ and for dots in addresses that are written out, as in "jane (at) mail (dot) example"
_AT = re.compile(r"@|[(\[{]at[)\]}]", re.I)
_HOST = re.compile(r"[\w-]++(?:(?:\.| ?[(\[{]dot[)\]}] ?)[\w-]++)*+", re.I)
_NOT_DIGIT = re.compile(r"[^0-9]+")

_SPAN = "kind int, start int, end int, seed boolean, context string, value string"


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        low = at
        while low > free and (text[low - 1].isascii() and text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        found = _DOMAIN.match(text, at) if low < at else None
        if found:
            yield low, found.end()
            free = found.end()
        at = text.find("@", max(free, at + 1))


def find_known(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every value with a checkable form, by kind and place."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _address_like(text: str) -> Iterator[tuple[int, int]]:
    """Words joined by an @ or by what stands for one, whatever the host looks like."""
    free = 0
    for m in _AT.finditer(text):
        written_out = m[0] != "@"
        high = low = m.start() - (written_out and text[m.start() - 1:m.start()] == " ")
        while low > free and (text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        host = _HOST.match(text, m.end() + (written_out and text[m.end():m.end() + 1] == " "))
        if low < high and host:
            yield low, host.end()
            free = host.end()


def _outside(spans: Iterator[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of some spans, in order, that touch none of ``taken``, in order too."""
    i = 0
    for low, high in spans:
        while i < len(taken) and taken[i][1] <= low:
            i += 1
        if i == len(taken) or taken[i][0] >= high:
            yield low, high


def _count_digits(text: str) -> int:
    return len(_NOT_DIGIT.sub("", text))


def _numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Identifiers with enough digits that touch no span of ``taken``, digit groups that belong together as one."""
    at = i = 0
    while m := _OTHER.search(text, at):
        low, at = m.span()
        while i < len(taken) and taken[i][1] <= low:
            i += 1
        if i < len(taken) and taken[i][0] < at:
            continue
        high = low + len(m[0].rstrip("._()/-"))
        if _count_digits(m[0]) < WHOLE_DIGITS:
            end = taken[i][0] if i < len(taken) else len(text)
            groups = text[low - 1:low] == "(" and _GROUPS.match(text, low - 1, end) or _GROUPS.match(text, low, end)
            if groups and groups.end() > high:
                low, high = groups.span()
                while _count_digits(text[low:high]) > MOST_DIGITS and (last := _LAST_GROUP.search(text, low, high)):
                    high = last.start()
        at = max(at, high)
        if _count_digits(text[low:high]) >= LEAST_DIGITS:
            yield low, high


def _spans(text: str) -> list[dict]:
    """Known values, and other identifiers that touch none of them."""
    known = find_known(text)
    taken = sorted((a, b) for _, a, b in known)
    addresses = list(_outside(_address_like(text), taken))
    others = [(None, *span) for span in [*addresses, *_numbers(text, sorted(taken + addresses))]]
    return [{"kind": k, "start": a, "end": b, "seed": k is not None, "value": text[a:b],
             "context": " ".join(text[max(0, a - 60):a].lower().split()[-2:])} for k, a, b in known + others]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()),
                               ("context", pa.string()), ("value", pa.string())]))
    for batch in batches:
        for piece in pieces(batch):
            spans = [_spans(t or "") for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(spans, kind)], ["key", "spans"])


def _trusted_values(spans: DataFrame) -> DataFrame:
    """(value, kind) of identifiers that confident patterns vouch for.

    A value keeps the kind it was first found as, so trust only grows and the
    search ends when a round adds nothing.
    """
    seen = cut_lineage(spans.where("context <> ''").select("context", "value").distinct(), "pattern-graph")
    seeds = cut_lineage(spans.where("seed").select("value", "kind").distinct(), "seed-values")
    size = seen.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    found = seeds.limit(0)
    while True:
        trusted = seeds.unionByName(found)
        patterns = (seen.join(trusted, "value").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("known"))
                    .join(size, "context").where((F.col("known") >= SUPPORT) & (F.col("known") >= CONFIDENT * F.col("n"))))
        more = cut_lineage(
            seen.join(patterns, "context").where((F.col("kind") == KINDS.index("email")) == F.col("value").rlike(f"(?i){_AT.pattern}"))
            .join(trusted, "value", "left_anti")
            .groupBy("value").agg(F.max_by("kind", F.struct(F.col("known") / F.col("n"), "known", "kind")).alias("kind")), "trusted-values")
        if more.isEmpty():
            return found
        found = found.unionByName(more)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``spans``, an array of (kind, start, end, seed).

    ``kind`` is a place in ``KINDS``; ``start`` and ``end`` count characters,
    end exclusive; ``seed`` marks values found by their form, which always
    stay.  Spans are sorted by kind and start.  Null and empty texts have none.
    Rows that repeat a key keep a row each.
    """
    kind = docs.schema[key].dataType.simpleString()
    scanned = cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                          .mapInArrow(_scan, f"key {kind}, spans array<struct<{_SPAN.replace(' ', ':').replace(',:', ',')}>>"), "spans")
    spans = scanned.select("key", F.inline("spans"))
    vouched = (spans.where("not seed").drop("kind").join(_trusted_values(spans), "value")
               .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end", "seed")).alias("more")))
    own = F.transform(F.filter("spans", lambda s: s["seed"]), lambda s: F.struct(s["kind"], s["start"], s["end"], s["seed"]))
    return scanned.join(vouched, "key", "left").select(
        F.col("key").alias(key),
        F.array_sort(F.when(F.col("more").isNull(), own).otherwise(F.concat(own, "more"))).alias("spans"))
