"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is ranked among the valid values of its format. The rank is permuted under a key,
and the value at the new rank becomes the pseudonym. Pseudonyms are therefore valid themselves, preserve length and
punctuation, and are consistent across documents and runs, without a lookup table or a shuffle. Distinct values of a
format never share a pseudonym, and anyone with the key can restore the originals.
"""

import math
import re
import string
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyhouse.llm.documents import expand_struct, pack_columns
from tallyhouse.llm.feistel import Feistel
from tallyhouse.llm.workers import make_arrow_udf

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_OCTET_DOMAINS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _permute_values(
    cipher: Feistel, tweak: str, values: Sequence, domains: Sequence[Sequence]
) -> list | None:
    """Permute the values jointly within their domains. Return None if any value is outside its domain."""
    rank = 0
    for value, domain in zip(values, domains):
        if value not in domain:
            return None
        rank = rank * len(domain) + domain.index(value)
    rank = cipher.permute(rank, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_symbols(cipher: Feistel, tweak: str, symbols: str) -> str:
    domains = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    return "".join(_permute_values(cipher, tweak, symbols, domains))


def _extract_symbols(value: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", value).lower()


def _restore_format(value: str, symbols: str) -> str:
    symbol_iter = iter(symbols)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(symbol_iter).upper() if match[0].isupper() else next(symbol_iter)
        ),
        value,
    )


def _luhn_digit(digits: str) -> str:
    weighted = (
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02}"


def _pseudonymize_email(cipher: Feistel, value: str) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_restore_format(prefix, _permute_symbols(cipher, 'email', _extract_symbols(prefix)))}.{tld}"


def _pseudonymize_iban(cipher: Feistel, value: str) -> str | None:
    symbols = _extract_symbols(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if len(symbols) < 15 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_symbols(cipher, f"iban {country}", account)
    return _restore_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_card(cipher: Feistel, value: str) -> str | None:
    digits = _extract_symbols(value)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    digits = digits[0] + _permute_symbols(cipher, f"card {digits[0]}", digits[1:-1])
    return _restore_format(value, digits + _luhn_digit(digits))


def _pseudonymize_ssn(cipher: Feistel, value: str) -> str | None:
    parts = _permute_values(
        cipher, "ssn", [int(part) for part in value.split("-")], _SSN_DOMAINS
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _pseudonymize_phone(cipher: Feistel, value: str) -> str | None:
    digits = _extract_symbols(value)
    if not 8 <= len(digits) <= 15:
        return None
    zone = digits[0] if value.startswith("+") else ""
    return _restore_format(
        value, zone + _permute_symbols(cipher, "phone", digits[len(zone) :])
    )


def _pseudonymize_ipv4(cipher: Feistel, value: str) -> str | None:
    parts = value.split(".")
    octets = _permute_values(
        cipher,
        "ipv4",
        [int(part) for part in parts],
        [_OCTET_DOMAINS[len(part)] for part in parts],
    )
    return octets and ".".join(map(str, octets))


def _date(cipher: Feistel, value: str) -> str | None:
    field_order = "ymd" if value[:4].isdigit() else "mdy" if "/" in value else "dmy"
    parts = dict(zip(field_order, map(int, re.findall("[0-9]+", value))))
    try:
        parsed_date = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    day_offsets = _permute_values(
        cipher,
        "date",
        [(parsed_date - _FIRST_DAY).days],
        [range((_LAST_DAY - _FIRST_DAY).days + 1)],
    )
    if day_offsets is None:
        return None
    parts = dict(
        zip("ymd", (_FIRST_DAY + timedelta(day_offsets[0])).isoformat().split("-"))
    )
    return _restore_format(value, "".join(parts[field] for field in field_order))


def _compile_number_pattern(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{pattern})(?!\w|\.\d)", re.ASCII)


_EMAIL_PATTERN = r"(?<![0-9A-Za-z_.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z])"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"

# Maps each PII kind to its regex and pseudonymizer. When matches overlap, the kind listed first takes precedence.
PII_KINDS: dict[str, tuple[re.Pattern, Callable[[Feistel, str], str | None]]] = {
    "email": (re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    "iban": (
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "ssn": (_compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "date": (
        re.compile(
            r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
            re.ASCII,
        ),
        _date,
    ),
    "ipv4": (_compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4),
    "phone": (
        _compile_number_pattern(
            _NORTH_AMERICAN_PHONE_PATTERN
            + r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
        ),
        _pseudonymize_phone,
    ),
    "card": (
        _compile_number_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
}


def _generate_pseudonyms(
    cipher: Feistel, kind: str, text: str
) -> Iterator[tuple[int, str]]:
    """Yield (start, pseudonym) for each valid match. Retry invalid matches without their last space-separated group."""
    (pattern, pseudonymizer), position = PII_KINDS[kind], 0
    while match := pattern.search(text, position):
        start = match.start()
        while match and not (pseudonym := pseudonymizer(cipher, match[0])):
            match = pattern.match(
                text, start, max(text.rfind(" ", start, match.end()), start)
            )
        if match:
            yield start, pseudonym
        position = match.end() if match else start + 1


def _apply_replacements(text: str, replacements: Iterable[tuple[int, str]]) -> str:
    parts, prev_end = [], 0
    for start, value in replacements:
        parts += text[prev_end:start], value
        prev_end = start + len(value)
    return "".join(parts) + text[prev_end:]


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Pseudonymize valid values of the selected ``PII_KINDS`` in ``text`` and add ``pii_spans`` (kind, start, end).

    Card numbers must pass the Luhn check and keep their first digit. IBANs must have valid check digits and keep
    their country code. Phone numbers must have 8 to 15 digits and keep the first digit after a plus sign. IPv4
    octets keep their digit count. Dates from 1900 to 2099 are recognized as 2024-01-31, 31.01.2024 or 01/31/2024
    and map consistently across these formats. Email addresses keep their top-level domain and any non-ASCII
    letters. Values that fail validation are left unchanged.

    Null or empty text is returned unchanged with no spans. Rows are processed independently, so IDs and duplicates
    have no effect. An existing ``pii_spans`` column is replaced. Only texts containing a digit or ``@`` are sent to
    the Python workers.
    """
    if unknown_kinds := set(kinds) - set(PII_KINDS):
        raise ValueError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown_kinds))}"
        )
    cipher = Feistel(key)

    def pseudonymize_text(text: str | None) -> tuple[str | None, list]:
        matches, masked_text = [], text or ""
        for kind in filter(kinds.__contains__, PII_KINDS):
            replacements = list(_generate_pseudonyms(cipher, kind, masked_text))
            matches += ((start, pseudonym, kind) for start, pseudonym in replacements)
            masked_text = _apply_replacements(
                masked_text,
                ((start, "\0" * len(pseudonym)) for start, pseudonym in replacements),
            )
        matches.sort()
        spans = [
            (kind, start, start + len(pseudonym)) for start, pseudonym, kind in matches
        ]
        return (
            _apply_replacements(text, (match[:2] for match in matches))
            if matches
            else None
        ), spans

    result_schema = (
        "replaced string, pii_spans array<struct<kind: string, start: int, end: int>>"
    )
    text = col("text").cast("string")
    pseudonymized = make_arrow_udf(
        docs.sparkSession, result_schema, lambda: pseudonymize_text
    )(when(text.rlike("[0-9@]"), text))
    df = docs.select(pack_columns(docs, ["pii_spans"]), expand_struct(pseudonymized))
    df = df.withColumn(
        "row", col("row").withField("text", coalesce("replaced", "row.text"))
    )
    return df.select("row.*", "pii_spans")


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the original text from the output of ``pseudonymize``, given the same key."""
    cipher = Feistel(key, inverse=True)

    def restore_text(row: dict) -> str | None:
        text = row["text"]
        spans = (
            (PII_KINDS[span["kind"]][1], span["start"], span["end"])
            for span in row["pii_spans"]
        )
        return text and _apply_replacements(
            text,
            (
                (start, decrypt(cipher, text[start:end]))
                for decrypt, start, end in spans
            ),
        )

    restore_udf = make_arrow_udf(docs.sparkSession, "string", lambda: restore_text)
    return docs.withColumn("text", restore_udf(struct("text", "pii_spans")))
