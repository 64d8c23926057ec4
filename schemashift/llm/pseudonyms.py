"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is first checked to be what it looks like, then permuted under a key
within the values of its own format by a Feistel network. Equal values get
equal pseudonyms in every document, different values different ones, and the
owner of the key can turn them back.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Characters of a long value that are permuted together.
CODE_BLOCK = 256
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, tweak: str, i: int, half: int, bits: int) -> int:
        stream = hashlib.shake_256(self._key + f"{tweak}/{i}/{half}".encode())
        return int.from_bytes(stream.digest(bits // 8 + 1), "little") & ((1 << bits) - 1)

    def apply(self, value: int, size: int, tweak: str, inverse: bool = False) -> int:
        """Permute `value` among range(size); each `tweak` has its own order.

        The network permutes the next power of four. Values that leave the
        range are permuted on until they return, which keeps it one to one.
        """
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        tweak, mask = f"{tweak}/{size}", (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            if inverse:
                for i in reversed(range(ROUNDS)):
                    left, right = right ^ self._round(tweak, i, left, bits), left
            else:
                for i in range(ROUNDS):
                    left, right = right, left ^ self._round(tweak, i, right, bits)
            value = left << bits | right
            if value < size:
                return value

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a payment card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _refill(shape: str, characters: str) -> str:
    """Put new digits in place of those of `shape`, keeping all else."""
    new = iter(characters)
    return "".join(next(new) if c.isdigit() else c for c in shape)


class Pseudonymizer:
    """Replaces each valid value in a text by its pseudonym.

    Kinds: payment cards (Luhn digit right), phone numbers in international
    form or as three-three-four digits, IPv4 addresses, calendar dates from
    1900 to 2099 (ISO, day.month.year, month/day/year), e-mail addresses,
    access keys, hexadecimal digests and passwords that are written out.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        self._permutation, self._inverse = Permutation(key), inverse

    def _permute(self, value: int, size: int, tweak: str) -> int:
        return self._permutation.apply(value, size, tweak, self._inverse)

    def _digits(self, digits: str, tweak: str) -> str:
        return str(self._permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
            return None
        payload = self._digits(digits[:-1], "card")
        return _refill(text, payload + luhn_digit(payload))

    def phone(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 10 <= len(digits) <= 15:
            return None
        # The last nine digits change, alike with and without a country code.
        return _refill(text, digits[:-9] + self._digits(digits[-9:], "phone"))

    def address(self, text: str) -> str | None:
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        number = self._permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, number.to_bytes(4, "big")))

    def day(self, text: str) -> str | None:
        first, mark, second, _, third = re.split(r"([-./])", text)
        order = {"-": (first, second, third), ".": (third, second, first), "/": (third, first, second)}[mark]
        try:
            place = date(*map(int, order)).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= place < DAYS:
            return None
        new = date.fromordinal(FIRST_DAY + self._permute(place, DAYS, "date"))
        form = {"-": "{0:04}-{1:02}-{2:02}", ".": "{2:02}.{1:02}.{0:04}", "/": "{1:02}/{2:02}/{0:04}"}[mark]
        return form.format(new.year, new.month, new.day)

    def digest(self, text: str) -> str:
        return f"{self._permute(int(text, 16), 16 ** len(text), 'digest'):0{len(text)}x}"

    def code(self, text: str) -> str:
        """Permute letters and digits among those of the same kind and place.

        Long values change block by block, each in an order that the block before
        it chooses as well.
        """
        blocks, before = [text[i : i + CODE_BLOCK] for i in range(0, len(text), CODE_BLOCK)], ""
        changed = []
        for block in blocks:
            changed.append(self._code_block(block, before))
            before = changed[-1] if self._inverse else block
        return "".join(changed)

    def _code_block(self, text: str, before: str) -> str:
        kinds = [next((a for a in _ALPHABETS if c in a), c) for c in text]
        number, size = 0, 1
        for c, kind in zip(text, kinds, strict=True):
            number, size = number * len(kind) + kind.index(c), size * len(kind)
        number = self._permute(number, size, f"code {before}" + "".join(kind[0] for kind in kinds))
        new = []
        for kind in reversed(kinds):
            number, i = divmod(number, len(kind))
            new.append(kind[i])
        return "".join(reversed(new))

    def __call__(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kind of each value replaced."""
        kinds: list[str] = []

        def replaced(match: re.Match) -> str:
            kind = match.lastgroup
            new = getattr(self, _FORMATS[kind][1])(match[kind])
            if new is None:
                return match[0]
            kinds.append(kind)
            return match[0].replace(match[kind], new, 1)

        for pattern, hint in _SCANS:
            if hint is None or hint in text:
                text = pattern.sub(replaced, text)
        return text, kinds


_FORMATS: dict[str, tuple[str, str]] = {
    "date": (r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w-]|[./]\d)", "day"),
    "ip": (r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)", "address"),
    "card": (r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)", "card"),
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ .-]?\d){5,11}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w|-\d)", "phone"),
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9](?:[A-Za-z0-9._%+-]*)(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", "code"),
    "key": (r"(?<=\bAKIA)[A-Z0-9]{16}\b", "code"),
    "digest": (r"(?<![0-9A-Za-z])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?![0-9A-Za-z])", "digest"),
    "password": (r"(?<=\bpassword=)[^\s\"'<>]+", "code"),
}


def _scan(*kinds: str) -> re.Pattern:
    return re.compile("|".join(f"(?P<{kind}>{_FORMATS[kind][0]})" for kind in kinds), re.ASCII)


# Patterns that need a certain string are only tried on texts that have it.
_SCANS = [
    (_scan("email"), "@"),
    (_scan("key"), "AKIA"),
    (_scan("password"), "password="),
    (_scan("date", "ip", "card", "phone", "digest"), None),
]


def pseudonymize(
    docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", inverse: bool = False
) -> DataFrame:
    """Replace personal values in every whole text: (id, text, n_replaced, kinds).

    `kinds` lists the kind of each value replaced, by kind and place. With
    `inverse` and the same key, pseudonyms turn back into the values. One row
    per input row; a NULL text stays NULL with nothing replaced. Other columns
    are ignored.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonymizer = Pseudonymizer(key, inverse)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            done = [(None, []) if text is None else pseudonymizer(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([text for text, _ in done], pa.string()),
                    pa.array([len(kinds) for _, kinds in done], pa.int64()),
                    pa.array([kinds for _, kinds in done], pa.list_(pa.string())),
                ],
                ["id", "text", "n_replaced", "kinds"],
            )

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    replaced = narrow.mapInArrow(replace, f"id {kind}, text string, n_replaced long, kinds array<string>")
    return replaced.withColumnsRenamed({"id": id_col, "text": text_col})
