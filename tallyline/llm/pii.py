"""Personal data in texts.

A regular expression proposes a span, a validator such as a checksum confirms it, and the words around it raise or
lower its score. Texts are scanned where they are read; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.support.spans import replace_spans
from tallyline.llm.support.workers import text_function

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.35, -0.25
# Words which suggest that a number or an address belongs to no person.
DOUBTING_WORDS = frozenset(
    {
        "dummy",
        "example",
        "invoice",
        "isbn",
        "order",
        "sample",
        "serial",
        "tracking",
        "version",
    }
)

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_LETTERS = re.compile(r"[^\W\d_]+")


def passes_luhn(span: str) -> bool:
    """Whether the digits end in a Luhn check digit, as those of payment cards do."""
    digits = _digits(span)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_card_number(span: str) -> bool:
    """Whether there are 12 to 19 digits, and they pass the Luhn check."""
    return 12 <= len(_digits(span)) <= 19 and passes_luhn(span)


def is_iban(span: str) -> bool:
    """Whether an international bank account number has a possible length and passes its mod-97 check."""
    compact = span.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
    )


def is_cpf(span: str) -> bool:
    """Whether a Brazilian taxpayer number ends in its two mod-11 check digits, and is not one digit repeated."""
    digits = _digits(span)
    checks = [
        sum(digit * (size + 1 - at) for at, digit in enumerate(digits[:size]))
        * 10
        % 11
        % 10
        for size in (9, 10)
    ]
    return digits[9:] == checks and len(set(digits)) > 1


def is_ssn(span: str) -> bool:
    """Whether a US social security number avoids the ranges that are never issued."""
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ip_address(span: str) -> bool:
    """Whether no part is above 255."""
    parts = [part.lstrip("0") for part in span.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_phone_number(span: str) -> bool:
    """Whether there are 9 to 15 digits."""
    return 9 <= len(_digits(span)) <= 15


@dataclass(frozen=True)
class Recognizer:
    """How to find one ``kind`` of personal data.

    Every text that matches ``pattern`` must also match ``hint``, a simpler expression in RE2 syntax that sorts out
    most texts in bulk. ``score`` is the confidence in a validated span with none of the ``context`` words near it.
    If the pattern opens with a run of some characters, ``opening_run`` names their class; the search then tries
    each run once, and not from every character in it, which would take quadratic time on a very long one.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: frozenset[str]
    validator: Callable[[str], bool] = bool
    opening_run: str | None = None

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """The kind, start, end and score of each leftmost, non-overlapping match that passes the validator."""
        here = re.compile(self.pattern)
        further_on = (
            re.compile(f"(?<!{self.opening_run}){self.pattern}")
            if self.opening_run
            else here
        )
        end = 0
        while match := here.match(text, end) or further_on.search(text, end):
            start, end = match.span()
            if start == end:
                raise ValueError(f"The pattern for {self.kind} matches an empty text.")
            if self.validator(match[0]):
                yield self.kind, start, end, self._score(text, start, end)

    def _score(self, text: str, start: int, end: int) -> float:
        around = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        words = set(_LETTERS.findall(around.lower()))
        score = (
            self.score
            + SUPPORT * bool(words & self.context)
            + DOUBT * bool(words & DOUBTING_WORDS)
        )
        return round(min(max(score, 0.0), 1.0), 4)


# Kinds whose form is evidence enough: doubt never takes them below ``MIN_SCORE``.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        opening_run=r"[A-Za-z0-9._%+-]",
        hint="@",
        score=0.9,
        context=frozenset(
            {"contact", "correo", "courriel", "email", "kontakt", "mail"}
        ),
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]++(?:\.[0-9]++){3}",
        opening_run="[0-9]",
        hint=r"\.[0-9]+\.[0-9]+\.",
        validator=is_ip_address,
        score=0.75,
        context=frozenset({"address", "client", "host", "ip", "login", "server"}),
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint=r"[0-9]([ -]?[0-9]){11}",
        validator=is_card_number,
        score=0.8,
        context=frozenset(
            {
                "amex",
                "card",
                "carte",
                "cartão",
                "credit",
                "karte",
                "mastercard",
                "tarjeta",
                "visa",
            }
        ),
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        validator=is_phone_number,
        score=0.75,
        context=frozenset(
            {
                "call",
                "fax",
                "mobile",
                "phone",
                "tel",
                "telefon",
                "telefone",
                "teléfono",
                "téléphone",
            }
        ),
    ),
)

# Further kinds. Those that score below ``MIN_SCORE`` count only beside one of their context words.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        hint="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        validator=is_iban,
        score=0.85,
        context=frozenset(
            {
                "account",
                "bank",
                "compte",
                "conta",
                "cuenta",
                "iban",
                "konto",
                "transfer",
            }
        ),
    ),
    Recognizer(
        kind="cpf",
        pattern=r"\b[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}\b",
        hint=r"[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}",
        validator=is_cpf,
        score=0.45,
        context=frozenset({"contribuinte", "cpf", "taxpayer", "titular"}),
    ),
    Recognizer(
        kind="ssn",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        hint="-[0-9]{2}-[0-9]{4}",
        validator=is_ssn,
        score=0.4,
        context=frozenset({"security", "social", "ssn"}),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+(.-])(?<![0-9)] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}\b",
        hint="[0-9]{3}[ .-][0-9]{4}",
        validator=is_phone_number,
        score=0.3,
        context=BASE_RECOGNIZERS[-1].context,
    ),
    Recognizer(
        kind="password",
        pattern=r"(?<==)[^\s=&;,.\"']{8,}",
        hint="=",
        score=0.3,
        context=frozenset(
            {"contraseña", "passwd", "password", "passwort", "pwd", "senha"}
        ),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding with at least ``min_score``.

    Positions count code points from 0, and the end is exclusive. Spans are ordered by start and then as the
    recognizers are; those of different kinds may overlap. A null or empty text has none. Each row is scanned whole
    and on its own, whatever its id. An input column of that name is replaced, and an empty table stays empty.
    """
    scan = text_function(
        docs.sparkSession,
        partial(_scan, recognizers=recognizers, min_score=min_score),
        _SPANS,
    )
    return docs.withColumn("pii_spans", scan("text"))


def redact(found: DataFrame) -> DataFrame:
    """Replace each of a text's ``pii_spans`` with a label such as ``<EMAIL>``, and drop that column."""
    labelled = F.transform(
        "pii_spans",
        lambda span: span.withField(
            "replacement", F.format_string("<%s>", F.upper(span["kind"]))
        ),
    )
    return replace_spans(found, labelled).drop("pii_spans")


def _scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> pa.Array:
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        is_hinted = pc.match_substring_regex(texts, recognizer.hint).fill_null(False)
        for row in np.flatnonzero(is_hinted.to_numpy(zero_copy_only=False)):
            found[row] += [
                span
                for span in recognizer.find(texts[row].as_py())
                if span[-1] >= min_score
            ]
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in found], pa.list_(_SPAN)
    )


def _digits(span: str) -> list[int]:
    return [int(character) for character in span if "0" <= character <= "9"]
