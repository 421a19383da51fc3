"""Pseudonyms for personal data: values permuted by a secret key within their own format."""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address, IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.llm.tables import table
from sirenscope.llm.words import slices

KEY_SETTING = "spark.sirenscope.pseudonym.key"
ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099
DIGITS, HEX = "0123456789", "0123456789abcdef"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each kind of value; the first that fits at a place is taken. No match starts
# within a run of letters it could have begun with, so long runs are read once.
VALUES = re.compile(
    r"""
    (?<![\w.%+-])(?P<email>[\w.%+-]++(?=@[\w-]++\.[\w-]))
  | (?P<secret>(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=key))["']?[ \t]?[=:][ \t]?["']?[A-Za-z0-9_/+-]{16,}
      | (?i:(?<=bearer))[ ][A-Za-z0-9_/+.-]{16,})
  | (?<![A-Za-z0-9])(?P<access>(?:AKIA|ASIA)[A-Z0-9]{16})(?![A-Za-z0-9])
  | (?<![A-Za-z0-9])(?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])
  | (?<![A-Za-z0-9:.])(?P<address6>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![A-Za-z0-9:.])
  | (?<![0-9.])(?i:(?<!version[ ]))(?P<address>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])
  | (?P<phone>\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])
      | (?<![0-9])(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]))
  | (?<![0-9-])(?P<insurance>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])
  | (?<![0-9])(?P<card>[0-9]{13,19}
      | [0-9]{4}(?P<gap>[ -])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}
      | [0-9]{4}(?P<space>[ -])[0-9]{6}(?P=space)[0-9]{5})(?![0-9])
  | (?<![0-9])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])
    """,
    re.VERBOSE,
)
# The first format in which a date is valid is taken.
DATE_FORMATS = {"-": ["%Y-%m-%d"], "/": ["%m/%d/%Y", "%d/%m/%Y"], ".": ["%d.%m.%Y"]}


class Pseudonyms:
    """Replaces validated values by others of the same format; the same value always by the same one.

    Every format numbers its values from 0. A Feistel network permutes the
    numbers, repeated while the result lies outside the format, so different
    values get different pseudonyms.
    """

    def __init__(self, key: bytes):
        self.key = blake2b(key).digest()
        self.replace_value = lru_cache(100_000)(self._replace_value)

    def permute(self, number: int, size: int, kind: str) -> int:
        """Another number below ``size``; each kind and size has its own permutation."""
        half = max(1, (max(2, size) - 1).bit_length() + 1 >> 1)
        mask, width = (1 << half) - 1, half // 8 + 1
        while True:
            left, right = number >> half, number & mask
            for turn in range(ROUNDS):
                seed = f"{kind} {size} {turn} ".encode() + right.to_bytes(width, "big")
                keyed = int.from_bytes(blake2b(seed, key=self.key, digest_size=min(64, width + 8)).digest(), "big")
                left, right = right, left ^ (keyed & mask)
            number = left << half | right
            if number < size:
                return number

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values it had."""
        count = 0

        def swap(match: re.Match) -> str:
            nonlocal count
            found = self.replace_value(match.lastgroup if match.lastgroup not in ("gap", "space") else "card", match[0])
            count += found is not None
            return match[0] if found is None else found

        return VALUES.sub(swap, text), count

    def _replace_value(self, kind: str, value: str) -> str | None:
        """Pseudonym of a value; None if it is not valid."""
        return getattr(self, kind)(value)

    def characters(self, kind: str, value: str, alphabets: Callable[[int, str], str], valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute the characters that have an alphabet; the others stay."""
        own = [alphabets(i, c) for i, c in enumerate(value)]
        number, size = 0, 1
        for c, alphabet in zip(value, own):
            if alphabet:
                number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
        shape = f"{kind} {[len(a) for a in own if a]}"
        while True:
            rest = number = self.permute(number, size, shape)
            result = list(value)
            for i in range(len(value) - 1, -1, -1):
                if own[i]:
                    rest, place = divmod(rest, len(own[i]))
                    result[i] = own[i][place]
            if valid("".join(result)):
                return "".join(result)

    def email(self, value: str) -> str:
        return self.characters("email", value, lambda _, c: next((a for a in (DIGITS, LOWER, UPPER) if c in a), ""))

    def secret(self, value: str) -> str:
        start = re.search(r"[A-Za-z0-9_/+.-]{16,}$", value).start()
        body = value[start:]
        alphabets = (HEX,) if set(body) <= set(HEX) else (DIGITS, LOWER, UPPER)
        return value[:start] + self.characters("secret", body, lambda _, c: next((a for a in alphabets if c in a), ""))

    def access(self, value: str) -> str:
        """The first four letters name the kind of key and stay."""
        return value[:4] + self.characters("access", value[4:], lambda _, c: DIGITS if c in DIGITS else UPPER)

    def iban(self, value: str) -> str | None:
        """Country and grouping stay; the two digits after the country are a checksum, before and after."""
        if account_checksum(value) != 1:
            return None
        body = self.characters("iban", value[4:], lambda _, c: next((a for a in (DIGITS, UPPER) if c in a), ""))
        return f"{value[:2]}{98 - account_checksum(value[:2] + '00' + body):02}{body}"

    def address6(self, value: str) -> str | None:
        """Times and short names around colons are no addresses."""
        try:
            IPv6Address(value)
        except ValueError:
            return None
        digits = HEX if value == value.lower() else HEX.upper()
        return self.characters("address6", value, lambda _, c: digits if c in digits else "") if len(value) > 7 else None

    def address(self, value: str) -> str | None:
        try:
            return str(IPv4Address(self.permute(int(IPv4Address(value)), 1 << 32, "address")))
        except ValueError:
            return None

    def phone(self, value: str) -> str | None:
        """The country code stays."""
        code = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]|", value).end()
        if not 7 <= sum(c in DIGITS for c in value) <= 15:
            return None
        return value[:code] + self.characters("phone", value[code:], lambda _, c: DIGITS if c in DIGITS else "")

    def insurance(self, value: str) -> str | None:
        """Numbers that were never given out are left alone."""
        given = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}").fullmatch
        if not given(value):
            return None
        return self.characters("insurance", value, lambda _, c: DIGITS if c in DIGITS else "", lambda v: given(v) is not None)

    def card(self, value: str) -> str | None:
        """The last digit is a checksum, before and after."""
        if checksum(value):
            return None
        body = self.characters("card", value[:-1], lambda _, c: DIGITS if c in DIGITS else "")
        return body + str(-checksum(body + "0") % 10)

    def date(self, value: str) -> str | None:
        """The pseudonym is read in the same format, so dates of different formats never share one."""
        form, day = read_date(value)
        if form is None or not 0 <= day < DAYS:
            return None
        while True:
            day = self.permute(day, DAYS, "date")
            found = dt.date.fromordinal(FIRST_DAY + day).strftime(form)
            if read_date(found)[0] == form:
                return found


def read_date(value: str) -> tuple[str | None, int]:
    """The format of a date and its day, counted from FIRST_DAY; no format if it is not valid."""
    for form in DATE_FORMATS[next(c for c in value if c not in DIGITS)]:
        try:
            return form, dt.datetime.strptime(value, form).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
    return None, 0


def checksum(value: str) -> int:
    """Luhn sum of the digits, modulo 10: 0 for valid card numbers."""
    digits = [int(c) for c in reversed(value) if c in DIGITS]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def account_checksum(value: str) -> int:
    """Remainder by 97 of an international account number: 1 for valid ones."""
    letters = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97


def secret_key(spark: SparkSession) -> bytes:
    """The key in the session's setting KEY_SETTING; without one, a new key that links values in this run only."""
    setting = spark.conf.get(KEY_SETTING, None)
    return setting.encode() if setting else secrets.token_bytes(32)


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``count``, which replaces a column of that name.

    Card, account, phone and insurance numbers, dates, internet addresses, names
    in e-mail addresses and secrets keep their format. Numbers that fail their
    validation, null and empty texts stay as they are. The time for a text grows
    with its length, also where it has no spaces.
    """
    docs = docs.drop(count)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for batch in slices(batches, text):
            texts = batch.column(text)
            # Every kind of value holds one of these characters.
            rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@=:]"), False)).to_pylist()
            values, counts = texts.to_pylist(), [0] * len(texts)
            for row in rows:
                values[row], counts[row] = pseudonyms.replace(values[row])
            columns = [pa.array(values, pa.string()) if name == text else batch.column(name) for name in names]
            yield pa.record_batch([*columns, pa.array(counts, pa.int64())], [*names, count])

    return docs.mapInArrow(run, docs.withColumn(count, F.lit(0).cast("long")).schema)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret_key(spark))
