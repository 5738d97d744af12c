"""Finds personal data in whole texts by exact patterns and by a sequence model.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers.  A linear-chain conditional random field over the shapes of
words adds what has no fixed pattern: addresses written out in words, local
phone numbers, identity numbers and secret keys.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.shape_model import ShapeModel, train
from finsheets.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match that fails from the start of a run of digits fails from its other digits too, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each is found from its ``@``, so that long runs are read once."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Every match of the patterns, by start and then in the order of ``KINDS``."""
    found = list(emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _finder(model: ShapeModel):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [text or "" for text in part.column(1).to_pylist()]
                base = [pattern_spans(text) for text in texts]
                counts = [[sum(span[0] == kind for span in spans) for spans in base] for kind in KINDS]
                written = [",".join(f"{k}:{a}:{b}" for k, a, b in spans) for spans in base]
                digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in written]
                for i, added in model.spans(texts).items():
                    # A span of the model that touches a pattern's match says nothing new.
                    new = [s for s in added if all(s[2] <= a or b <= s[1] for _, a, b in base[i])]
                    written[i] = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted([*base[i], *new], key=lambda s: s[1]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(n, pa.int64()) for n in counts], pa.array(digests), pa.array(written)],
                    ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return find


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       model: ShapeModel | None = None) -> DataFrame:
    """For every row of ``docs`` its spans of personal data, as ``kind:start:end`` in characters.

    The counts and ``base_sha256`` cover what the patterns find; ``spans`` also has what the model
    adds, under kinds of its own.  Null and empty texts have no spans.  Repeated rows are searched one
    by one, and other columns of ``docs`` play no part, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_finder(model or train()), "doc_id long, n_email long, n_ip long, n_card long, "
                                                       "n_phone long, base_sha256 string, spans string")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every text of ``documents``."""
    return find_personal_data(read(spark, folder, "documents"))
