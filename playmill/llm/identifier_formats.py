"""Personal identifier (PII) formats: detection, validation and format-preserving pseudonymization."""

from __future__ import annotations

import calendar
import json
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    format_string,
    from_json,
    instr,
    left,
    lit,
    pmod,
    printf,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from playmill.llm.feistel import Feistel
from playmill.llm.frames import bind_once


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier format. ``rewrite`` returns the pseudonym for a match of ``pattern``, or null if it is invalid.

    Formats of the same ``kind`` share a permutation, so a value gets the same pseudonym regardless of formatting.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Feistel], Column]


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_digits(text: Column) -> Column:
    return _extract_all(text, r"\d").cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding replacement, preserving the surrounding text."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda gap, value: concat_ws("", gap, value),
        ),
        "",
    )


def _permute_digits(digits: Column, permute: Feistel, n_kept: Column | int) -> Column:
    """Permute all digits except the first ``n_kept``."""
    lower_bounds, upper_bounds = (
        concat(
            F.slice(digits, 1, n_kept), array_repeat(lit(bound), size(digits) - n_kept)
        )
        for bound in (0, 9)
    )
    return permute(digits, lower_bounds, upper_bounds)


def _append_luhn_digit(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return array_append(
        digits, pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10))
    )


def _pseudonymize_card(text: Column, permute: Feistel) -> Column:
    """Preserve the network prefix (the first digit, or two if it is a 2) and recompute the Luhn check digit."""
    payload = _extract_digits(substring(text, 1, F.length(text) - 1))
    new_digits = bind_once(
        _permute_digits(payload, permute, n_kept=1 + text.startswith("2").cast("int")),
        _append_luhn_digit,
    )
    return when(
        _append_luhn_digit(payload) == _extract_digits(text),
        _replace_matches(text, r"\d", new_digits),
    )


def _add_iban_check_digits(country: Column, account: Column) -> Column:
    values = transform(
        _extract_all(concat(account, country, lit("00")), r"\w"),
        lambda char: conv(char, 36, 10),
    )
    remainder = aggregate(
        _extract_digits(array_join(values, "")),
        lit(0),
        lambda acc, digit: (10 * acc + digit) % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _pseudonymize_iban(text: Column, permute: Feistel) -> Column:
    """Preserve the country code and the letters of the bank code, and recompute the two check digits."""
    country = substring(text, 1, 2)
    account = substring(text, 5, F.length(text))
    new_account = _replace_matches(
        account, r"\d", _permute_digits(_extract_digits(account), permute, n_kept=0)
    )
    return when(
        _add_iban_check_digits(country, account) == text,
        bind_once(new_account, lambda bban: _add_iban_check_digits(country, bban)),
    )


def _pseudonymize_nanp_phone(text: Column, permute: Feistel) -> Column:
    """Preserve any country code, and whether the area code and exchange start with 2-9, as assigned ones do."""
    digits = _extract_digits(text)
    national_number = F.slice(digits, -10, 10)
    lower_bounds = transform(
        national_number,
        lambda digit, index: when(index.isin(0, 3) & (digit >= 2), 2).otherwise(0),
    )
    upper_bounds = transform(
        national_number,
        lambda digit, index: when(index.isin(0, 3) & (digit < 2), 1).otherwise(9),
    )
    return _replace_matches(
        text,
        r"\d",
        concat(
            F.slice(digits, 1, size(digits) - 10),
            permute(national_number, lower_bounds, upper_bounds),
        ),
    )


def _pseudonymize_international_phone(text: Column, permute: Feistel) -> Column:
    """Preserve the first two digits. A number's end can be ambiguous, so digits past the minimum length never affect earlier ones."""

    def rewrite(digits: Column) -> Column:
        def append_digit(acc: Column, digit: Column) -> Column:
            plaintext_prefix = acc if permute.inverse else F.slice(digits, 1, size(acc))
            permuted = _permute_digits(
                array_append(plaintext_prefix, digit), permute, size(acc)
            )
            return array_append(acc, element_at(permuted, -1))

        head = _permute_digits(F.slice(digits, 1, _MIN_PHONE_DIGITS), permute, n_kept=2)
        return aggregate(
            F.slice(digits, _MIN_PHONE_DIGITS + 1, size(digits)), head, append_digit
        )

    return _replace_matches(text, r"\d", bind_once(_extract_digits(text), rewrite))


def _pseudonymize_ssn(text: Column, permute: Feistel) -> Column:
    """Map a valid SSN to another: every part is nonzero, and the area number is below 900 and not 666."""
    area, group, serial = (
        _extract_all(text, r"\d+")[index].cast("int") for index in range(3)
    )
    permuted = permute(
        array(area - (area > 666).cast("int"), group, serial),
        lit([1, 1, 1]),
        lit([898, 99, 9999]),
    )
    pseudonym = bind_once(
        permuted,
        lambda parts: format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        ),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_ip_address(text: Column, permute: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_all(text, r"\d+")
    values = octets.cast("array<int>")
    lower_bounds = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), F.length(octet))
    )
    upper_bounds = transform(
        octets, lambda octet: element_at(lit([9, 99, 255]), F.length(octet))
    )
    is_valid = (array_max(values) <= 255) & (values.cast("array<string>") == octets)
    return when(
        is_valid,
        _replace_matches(text, r"\d+", permute(values, lower_bounds, upper_bounds)),
    )


def _table(values: list, data_type: str) -> Column:
    """Build a constant array that is sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(values)), f"array<{data_type}>")


def _class_bounds(
    position: Column, classes: Sequence[Sequence]
) -> tuple[Column, Column]:
    """Return the inclusive bounds of the class containing ``position``, a 1-based index into the concatenated classes."""
    offsets = _table([0, *accumulate(map(len, classes))], "int")
    preceding = F.filter(offsets, lambda offset: offset < position)
    following = F.filter(offsets, lambda offset: offset >= position)
    return array_max(preceding) + 1, array_min(following)


def _lowercase_letters(first: str, last: str) -> str:
    letters = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        letter
        for letter in letters
        if letter.upper() != letter == letter.upper().lower()
    )


# Each character of an email address is replaced with one from the same alphabet.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    *(_lowercase_letters(*bounds) for bounds in ("àž", "άώ", "аџ")),
)


def _pseudonymize_email(text: Column, permute: Feistel) -> Column:
    """Preserve the TLD and each character's alphabet and case; digits stay digits. The mapping is case-insensitive."""
    tld = concat(lit("."), substring_index(text, ".", -1))
    stem = substring(text, 1, F.length(text) - F.length(tld))
    lowercase = "".join(ALPHABETS)

    def rewrite(chars: Column) -> Column:
        def permute_positions(positions: Column) -> Column:
            lower_bounds = transform(
                positions, lambda position: _class_bounds(position, ALPHABETS)[0]
            )
            return permute(
                positions,
                lower_bounds,
                transform(
                    positions, lambda position: _class_bounds(position, ALPHABETS)[1]
                ),
            )

        def restore_case(original_char: Column, position: Column) -> Column:
            return substring(
                when(lit(lowercase).contains(original_char), lowercase).otherwise(
                    lowercase.upper()
                ),
                position,
                1,
            )

        positions = transform(
            chars,
            lambda char: instr(
                lit(lowercase), translate(char, lowercase.upper(), lowercase)
            ),
        )
        return zip_with(chars, bind_once(positions, permute_positions), restore_case)

    char_pattern = f"[{lowercase}{lowercase.upper()}]"
    return concat(
        _replace_matches(
            stem, char_pattern, bind_once(_extract_all(stem, char_pattern), rewrite)
        ),
        tld,
    )


_MONTHS = "January February March April May June July August September October November December".split()
_DATE_TOKEN_PATTERNS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(_MONTHS),
    "MMM": "|".join(month[:3] for month in _MONTHS),
    **dict.fromkeys(("MM", "dd"), r"\d\d"),
    **dict.fromkeys(("M", "d"), r"\d\d?"),
}
_FIRST_YEAR = 1900
_LAST_YEAR = 2099
_LEAP_DAY = 229

# Days of the year, encoded as 100 * month + day. Days in a class agree on their digit counts, on whether they also
# parse with day and month swapped, and on whether they fall in May, which has no distinct abbreviation. This ensures
# that a pseudonymized date parses with the same layout as the original.
DAY_CLASSES = [
    *(
        [
            100 * month + day
            for month in months
            for day in days
            if day <= calendar.mdays[month]
        ]
        for months in ((1, 2, 3, 4, 6, 7, 8, 9), (5,), (10, 11, 12))
        for days in (range(1, 10), range(10, 13), range(13, 32))
    ),
    [_LEAP_DAY],
]


def _tokenize_layout(layout: str) -> list[str]:
    return re.findall("[yMd]+|[^yMd]+", layout)


def _date_pattern(layout: str) -> str:
    tokens = _tokenize_layout(layout)
    return "".join(
        (
            f"({_DATE_TOKEN_PATTERNS[token]})"
            if token in _DATE_TOKEN_PATTERNS
            else re.escape(token)
        )
        for token in tokens
    )


def _parse_date(text: Column, layout: str) -> Column:
    """Parse a date into its ``day`` and a printf ``template`` that reproduces its formatting, or null if invalid."""
    tokens = _tokenize_layout(layout)
    pattern = _date_pattern(layout)
    field_tokens = [token for token in tokens if token in _DATE_TOKEN_PATTERNS]
    fields = {
        token[0]: regexp_extract(text, f"^{pattern}$", group)
        for group, token in enumerate(field_tokens, 1)
    }
    month_from_name = array_position(
        _table([month[:3] for month in _MONTHS], "string"), left(fields["M"], lit(3))
    )
    date = concat_ws(
        "-",
        fields["y"],
        month_from_name if "MMM" in layout else fields["M"],
        fields["d"],
    ).try_cast("date")

    def to_format_specifier(token: str) -> Column:
        if token in ("M", "MM", "d", "dd"):
            return concat(
                lit(f"%{'yMd'.index(token[0]) + 1}$0"),
                F.length(fields[token[0]]),
                lit("d"),
            )
        return lit(
            {"yyyy": "%1$d", "MMMM": "%4$s", "MMM": "%4$.3s"}.get(
                token, token.replace("%", "%%")
            )
        )

    template = concat(*map(to_format_specifier, tokens))
    return when(date.isNotNull(), struct(date.alias("day"), template.alias("template")))


def build_date_format(layouts: Sequence[str]) -> IdentifierFormat:
    """Build the format for valid dates from 1900 to 2099, using the first matching layout, e.g. ``MMM d, yyyy``."""

    def rewrite(text: Column, permute: Feistel) -> Column:
        month_days = _table(
            [day for day_class in DAY_CLASSES for day in day_class], "int"
        )

        def permute_date(parsed: Column) -> Column:
            year = F.year(parsed["day"])
            month_day = 100 * F.month(parsed["day"]) + F.day(parsed["day"])
            position = array_position(month_days, month_day).cast("int")
            # A leap day must map to another leap year, and 1900 is not one.
            stride = when(month_day == _LEAP_DAY, 4).otherwise(1)
            min_year = _FIRST_YEAR + when(month_day == _LEAP_DAY, 4).otherwise(0)
            year_and_bounds = (
                floor(value / stride).cast("int")
                for value in (year, min_year, lit(_LAST_YEAR))
            )
            permuted = permute(
                *map(
                    array,
                    year_and_bounds,
                    (position, *_class_bounds(position, DAY_CLASSES)),
                )
            )

            def format_date(parts: Column) -> Column:
                month = (element_at(month_days, parts[1]) / 100).cast("int")
                day_of_month = element_at(month_days, parts[1]) % 100
                month_name = element_at(_table(_MONTHS, "string"), month)
                return printf(
                    parsed["template"],
                    parts[0] * stride,
                    month,
                    day_of_month,
                    month_name,
                )

            return when(
                year.between(_FIRST_YEAR, _LAST_YEAR), bind_once(permuted, format_date)
            )

        return bind_once(
            coalesce(*(_parse_date(text, layout) for layout in layouts)), permute_date
        )

    return IdentifierFormat("date", "|".join(map(_date_pattern, layouts)), rewrite)


def _by_length(
    codes_by_length: dict[int, str], suffix_pattern: Callable[[int], str]
) -> str:
    return "|".join(
        f"(?:{'|'.join(codes.split())}){suffix_pattern(length)}"
        for length, codes in codes_by_length.items()
    )


# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes with fixed-length national numbers, keyed by that length.
_PHONE_LENGTHS = {
    8: "45 47 65 852",
    9: "27 31 33 34 41 48 61 351 420",
    10: "7 30 44 52 90 91",
}
_MIN_PHONE_DIGITS = 8


def _iban_suffix_pattern(length: int) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    return rf"\d\d(?:[A-Z\d]{{{length - 4}}}|(?: [A-Z\d]{{4}}){{{n_groups}}}{' ' * bool(remainder)}[A-Z\d]{{{remainder}}})"


# Digits plus Latin, Greek and Cyrillic letters, including accented ones. ASCII characters are listed individually
# because the JVM regex engine checks those in a single lookup, but checks ranges one at a time.
_EMAIL_NAME_CHARS = rf"{string.ascii_letters}{string.digits}\u00c0-\u052f"
EMAIL_LOCAL_CHAR = f"[{_EMAIL_NAME_CHARS}_.%+-]"
EMAIL_FORMAT = IdentifierFormat(
    "email",
    rf"{EMAIL_LOCAL_CHAR}++@[{_EMAIL_NAME_CHARS}.-]+\.(?:[A-Za-z]{{2,}}|[а-я]{{2,}})",
    _pseudonymize_email,
)

# Four digit groups followed by a fifth match as a card only if the first cannot be a year or other unrelated number.
_GROUPED_CARD_PATTERN = (
    r"(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{4}){3}|\d{4}(?:[ -]\d{4}){3}(?![ -]\d{4})"
)
_FIXED_LENGTH_PHONE_PATTERN = _by_length(
    _PHONE_LENGTHS, lambda length: rf"(?:[ .-]?\d){{{length}}}"
)

NUMBER_FORMATS = (
    IdentifierFormat(
        "card",
        rf"[2-6]\d{{12,18}}|\d{{16}}|{_GROUPED_CARD_PATTERN}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}",
        _pseudonymize_card,
    ),
    IdentifierFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{_by_length(IBAN_LENGTHS, _iban_suffix_pattern)}|[A-Z\d]{{15,34}})",
        _pseudonymize_iban,
    ),
    IdentifierFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymize_nanp_phone,
    ),
    IdentifierFormat(
        "phone",
        r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
        _pseudonymize_nanp_phone,
    ),
    IdentifierFormat(
        "phone",
        rf"\+(?:{_FIXED_LENGTH_PHONE_PATTERN}|[2-9](?:[ .-]?\d){{7,14}})",
        _pseudonymize_international_phone,
    ),
    IdentifierFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    IdentifierFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
)
