"""Pseudonyms that keep the format of personal numbers and dates.

A value is recognised by its form and validated (check digits, number ranges,
calendar).  Its place in the list of all values of that form is then moved by a
keyed Feistel network, so another valid value of the same form takes its place.
Equal values get equal pseudonyms in every document, and whoever has the key can
turn them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_CANDIDATE = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))"
    # Numbers under +1 have ten more digits; others end where their groups do.
    r"|(?P<phone>(?<![\w+])\+(?:1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,5}){2,5})(?![\w]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?:(?=T\d)|(?![\w/-]|\.\d)))"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<social>(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<national>(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|[ .]\d))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))"
)
_PROBE = re.compile(r"[0-9@]")


class Feistel:
    """Keyed permutation of ``range(size)`` for any size, by walking cycles that leave the range."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, kind: str, turn: int, value: int, bits: int) -> int:
        text = b"%s|%d|%d|%d" % (kind.encode(), turn, bits, value)
        digest = hashlib.blake2b(text, key=self.key, digest_size=64).digest()
        return int.from_bytes(digest, "big") & ((1 << bits) - 1)

    def permute(self, kind: str, value: int, size: int, back: bool = False) -> int:
        bits = max(1, -(-(size - 1).bit_length() // 2))
        turns = range(ROUNDS)
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            if back:
                for turn in reversed(turns):
                    left, right = right ^ self._mix(kind, turn, left, bits), left
            else:
                for turn in turns:
                    left, right = right, left ^ self._mix(kind, turn, right, bits)
            value = left << bits | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The digit that completes ``digits`` to a valid card number."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def card_end(form: str) -> int | None:
    """Where the shortest run of whole digit groups ends that is a valid card number."""
    for group in re.finditer(r"\d+", form):
        digits = re.sub(r"\D", "", form[: group.end()])
        if 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1]:
            return group.end()
    return None


def iban_digits(plain: str) -> str:
    """The check digits that an account number (written without spaces) must have."""
    number = "".join(str(int(c, 36)) for c in plain[4:] + plain[:2])
    return f"{98 - int(number + '00') % 97:02}"


def _refill(form: str, digits: str) -> str:
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


class Pseudonymiser:
    """Replaces validated values in texts; ``back`` restores them."""

    def __init__(self, key: bytes, back: bool = False):
        self.feistel, self.back = Feistel(key), back

    def _digits(self, kind: str, digits: str) -> str:
        return str(self.feistel.permute(f"{kind}{len(digits)}", int(digits), 10 ** len(digits), self.back)).zfill(len(digits))

    def email(self, name: str) -> str:
        """Letters stay letters of their case and digits digits."""
        bases = [26 if c.isalpha() else 10 if c.isdigit() else 1 for c in name]
        starts = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in name]
        value, size = 0, 1
        for c, start, base in zip(name, starts, bases):
            value, size = value * base + ord(c) - ord(start), size * base
        value, out = self.feistel.permute("email" + "".join(starts), value, size, self.back), []
        for start, base in zip(reversed(starts), reversed(bases)):
            value, rest = divmod(value, base)
            out.append(chr(ord(start) + rest))
        return "".join(reversed(out))

    def phone(self, form: str) -> str | None:
        """The first digit of the country code stays, for none begins with 0."""
        digits = re.sub(r"\D", "", form)
        return _refill(form, digits[0] + self._digits("phone" + digits[0], digits[1:])) if 8 <= len(digits) <= 15 else None

    def national(self, form: str) -> str:
        """A phone number of three, three and four digits without a country code."""
        return _refill(form, self._digits("national", re.sub(r"\D", "", form)))

    def social(self, form: str) -> str | None:
        """A social security number; some beginnings and all-zero parts are never given out."""
        given = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = form.replace("-", "")
        if not given(digits):
            return None
        digits = self._digits("social", digits)
        while not given(digits):
            digits = self._digits("social", digits)
        return _refill(form, digits)

    def iban(self, form: str) -> str | None:
        """Country and letters stay; the check digits fit the new account."""
        plain = form.replace(" ", "")
        if iban_digits(plain) != plain[2:4] or not 15 <= len(plain) <= 34:
            return None
        digits = re.sub(r"\D", "", plain[4:])
        account = _refill(plain[4:], self._digits("iban", digits)) if digits else plain[4:]
        return _refill(form, re.sub(r"\D", "", iban_digits(plain[:4] + account) + account))

    def card(self, form: str) -> str | None:
        """The shortest valid number of whole groups; what follows, such as an expiry date, stays."""
        end = card_end(form)
        if end is None:
            return None
        new = form
        while True:
            payload = self._digits("card", re.sub(r"\D", "", new[:end])[:-1])
            new = _refill(form[:end], payload + luhn_digit(payload)) + form[end:]
            if card_end(new) == end:
                return new

    def address(self, form: str) -> str | None:
        parts = [int(p) for p in form.split(".")]
        if max(parts) > 255:
            return None
        new = self.feistel.permute("address", int.from_bytes(bytes(parts), "big"), 1 << 32, self.back)
        return ".".join(map(str, new.to_bytes(4, "big")))

    def date(self, form: str) -> str | None:
        """Dates of two centuries change places, written as the old one was.

        03/04/2020 reads as day first; only what can't be read so is month first.
        """
        fields = re.split(r"[-./]", form)
        orders = [(0, 1, 2)] if "-" in form else [(2, 1, 0), (2, 0, 1)]
        for order in orders:
            try:
                day = date(*(int(fields[i]) for i in order)).toordinal()
            except ValueError:
                continue
            return self._other_date(form, fields, order, day) if FIRST_DAY <= day <= LAST_DAY else None
        return None

    def _other_date(self, form: str, fields: list[str], order: tuple[int, ...], day: int) -> str:
        """The next date on the cycle that fits the fields' widths and reads in the same order."""
        while True:
            day = FIRST_DAY + self.feistel.permute("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, self.back)
            new = date.fromordinal(day)
            parts = dict(zip(order, (new.year, new.month, new.day)))
            texts = [str(parts[i]).zfill(len(fields[i])) for i in range(3)]
            if [*map(len, texts)] == [*map(len, fields)] and (order != (2, 0, 1) or new.day > 12):
                return _refill(form, "".join(texts))

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with its validated values replaced, and how many there were."""
        if not text or not _PROBE.search(text):
            return text, 0
        count = 0

        def swap(found: re.Match) -> str:
            nonlocal count
            change: Callable[[str], str | None] = getattr(self, found.lastgroup)
            new = change(found[0])
            count += new is not None
            return found[0] if new is None else new

        return _CANDIDATE.sub(swap, text), count


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced", back: bool = False) -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced and counted in ``count_col``.

    Null texts stay null.  A column named like ``count_col`` is replaced.
    """
    kept = [c for c in docs.columns if c != count_col]
    at = kept.index(text_col)

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Pseudonymiser(key, back)
        for batch in batches:
            done = [worker.replace(text) for text in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([text for text, _ in done], batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], [*kept, count_col])

    shape = T.StructType([docs.schema[c] for c in kept] + [T.StructField(count_col, T.IntegerType())])
    return docs.select(*[F.col(c) for c in kept]).mapInArrow(swap, shape)
