"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are recognised by their format and validated (card numbers by their check
digit, dates by the calendar, network addresses by their range), then replaced by
another valid value of the same format: a keyed Feistel network permutes all values of
a format, so equal values get equal pseudonyms in every document and spelling, different
values never share one, and separators and layout stay. Without the key the
originals can't be told.

Defined results: a NULL text stays NULL, an empty one empty; text outside the
recognised values is unchanged; repeated rows give equal results; an empty
table gives an empty result.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Country codes of two digits. 1 and 7 have one digit, all others three.
TWO_DIGIT_CODES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)

#: What may start a number, and the formats of numbers in order of precedence. A
#: value never starts or ends inside a longer number, word or dotted sequence,
#: but a time may follow a date after a T.
START = re.compile(r"[0-9+(]")
NUMBERS = re.compile(
    r"(?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}(?=T\d)|(?:\d{4}-\d{2}-\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\w@/-]|\.\d)))"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w@]|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w@-]))"
    r"|(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w@-]))"
    r"|(?P<phone>(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![\w@])"
    r"|(?<![\w+])\+(?!1)\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w@])"
    r"|(?<![\w+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w@-]))",
    re.ASCII,
)
DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
MAILBOX = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}\Z")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """The image of ``value`` under a keyed permutation of the numbers below ``size``.

    A balanced Feistel network permutes the next even number of bits; images
    outside the range are permuted again until one falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            said = blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, left ^ (int.from_bytes(said, "little") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_until(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool]) -> int:
    """Like :func:`permute`, on the valid numbers alone; ``value`` must be one."""
    while True:
        value = permute(value, size, key, kind)
        if valid(value):
            return value


def check_digit(digits: str) -> int:
    """The Luhn check digit that ends a number starting with ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    given = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(given), form)


def country_code(digits: str) -> str:
    """The country code that starts an international number."""
    return digits[: 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3]


def _phone(form: str, key: bytes) -> str | None:
    """Permute the digits after the country code and the zero in brackets that may follow it.

    Numbers without a country code are read as North American, so they share their pseudonym with
    the same number after +1. Ten-digit numbers keep area and exchange codes that start with 2 to 9, others keep
    whether they start with 0.
    """
    digits = re.sub(r"[^0-9]", "", form)
    if not 7 <= len(digits) <= 15:
        return None
    code = country_code(digits) if form.startswith("+") else ""
    kept = code + "0" if re.match(rf"\+{code}[ .-]?\(0\)", form) else code
    free = digits[len(kept) :]

    def shape(v: int) -> tuple[bool, ...]:
        d = str(v).zfill(len(free))
        return (d[0] > "1", d[3] > "1") if len(free) == 10 else (d[0] > "0",)

    same = lambda v, wanted=shape(int(free)): shape(v) == wanted
    image = permute_until(int(free), 10 ** len(free), key, f"phone{code or 1}", same)
    return _refill(form, kept + str(image).zfill(len(free)))


def valid_ssn(value: int) -> bool:
    """Whether a social security number can have been issued: no part is all zeros, the first isn't 666 or above 899."""
    area, group, serial = value // 10**6, value // 10**4 % 100, value % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _ssn(form: str, key: bytes) -> str:
    """Valid numbers stay valid, and invalid ones invalid."""
    value = int(form.replace("-", ""))
    image = permute_until(value, 10**9, key, "ssn", lambda v, wanted=valid_ssn(value): valid_ssn(v) == wanted)
    return _refill(form, str(image).zfill(9))


def _card(form: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", form)
    if check_digit(digits[:-1]) != int(digits[-1]):
        return None
    image = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _refill(form, image + str(check_digit(image)))


def _ip(form: str, key: bytes) -> str | None:
    parts = [int(p) for p in form.split(".")]
    if max(parts) > 255:
        return None
    value = int.from_bytes(bytes(parts), "big")
    public = lambda v: 0 < v >> 24 < 224
    image = permute_until(value, 2**32, key, "ip", public if public(value) else lambda v: not public(v))
    return ".".join(map(str, image.to_bytes(4, "big")))


def _date(form: str, key: bytes) -> str | None:
    """Dates are read as year-month-day, day.month.year or month/day/year (else day/month/year).

    A day has one pseudonym in all spellings. It keeps whether it is after the 12th of its month, so that a
    day/month/year date can't turn into one that reads as month/day/year.
    """
    a, b, c = (int(p) for p in re.split(r"[./-]", form))
    orders = {"-": [(a, b, c)], ".": [(c, b, a)], "/": [(c, a, b), (c, b, a)]}[re.search(r"[./-]", form)[0]]
    for day_first, order in enumerate(orders):
        try:
            day = dt.date(*order).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        late = lambda v: dt.date.fromordinal(FIRST_DAY + v).day > 12
        same = lambda v, wanted=late(day - FIRST_DAY): late(v) == wanted
        new = dt.date.fromordinal(FIRST_DAY + permute_until(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", same))
        if "-" in form:
            return new.isoformat()
        first, second = (new.month, new.day) if "/" in form and not day_first else (new.day, new.month)
        mark = "." if "." in form else "/"
        return f"{first:02}{mark}{second:02}{mark}{new.year}"
    return None


def _email(form: str, key: bytes) -> str:
    """Permute the letters and digits of the part before the @, each within its kind."""
    kinds = [("0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz") if c.isalnum() else "" for c in form]
    value, size = 0, 1
    for c, kind in zip(form.lower(), kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    shape = "".join(k[:1] or c for c, k in zip(form, kinds))
    image, out = permute(value, size, key, f"email{shape}"), []
    for c, kind in zip(reversed(form), reversed(kinds)):
        if kind:
            image, at = divmod(image, len(kind))
            c = kind[at].upper() if c.isupper() else kind[at]
        out.append(c)
    return "".join(reversed(out))


FORMATS = {"card": _card, "ip": _ip, "date": _date, "phone": _phone, "ssn": _ssn, "email": _email}


@lru_cache(maxsize=65_536)
def pseudonym(kind: str, form: str, key: bytes) -> str | None:
    """The pseudonym of a value in the given format, or None if it isn't a valid one."""
    return FORMATS[kind](form, key)


def _mailboxes(text: str, key: bytes) -> tuple[str, int]:
    parts, done, found = [], 0, 0
    for m in DOMAIN.finditer(text):
        box = MAILBOX.search(text, max(done, m.start() - 64), m.start())
        if box:
            parts += [text[done : box.start()], pseudonym("email", box[0], key)]
            done, found = m.start(), found + 1
    return "".join([*parts, text[done:]]), found


def replace(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for personal values, and their number."""
    text, found = _mailboxes(text, key) if "@" in text else (text, 0)
    parts, done, at = [], 0, START.search(text)
    while at:
        end = at.start() + 1
        if (m := NUMBERS.match(text, at.start())) and (new := pseudonym(m.lastgroup, m[0], key)) is not None:
            parts += [text[done : m.start()], new]
            done = end = m.end()
            found += 1
        at = START.search(text, end)
    return "".join([*parts, text[done:]]), found


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of the ``text`` with pseudonyms and the number ``n`` of them."""

    @F.pandas_udf("text string, n long")
    def of(texts: pd.Series) -> pd.DataFrame:
        secret = blake2b(key.encode()).digest()
        return pd.DataFrame([(None, 0) if t is None else replace(t, secret) for t in texts], columns=["text", "n"])

    return of(text)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the column ``text``; the other columns are unchanged."""
    return docs.withColumn(text, pseudonymised(docs[text], key)["text"])
