"""PII entity kinds, with column expressions to detect and normalize them and to generate and format surrogates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    greatest,
    initcap,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.frames import let
from tillcast.llm.names import SCRIPTS, TITLES, Script

DIGITS = "0123456789"
GIVEN_NAMES = [
    name for script in SCRIPTS for name in f"{script.female} {script.male}".split()
]
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
ATTEMPTS_PER_LENGTH = 32

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"[0-9A-Fa-f]{1,4}"
DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NAME_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++"
# A name starts with a known given name or follows a title. Group 1 captures the name without the title.
PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.?[ -]\p{Lu})(?<!\p{L})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?=(?:{'|'.join(GIVEN_NAMES)})[ -]{NAME_WORD}))"
    rf"({NAME_WORD}(?:[ -]{NAME_WORD}){{0,3}})(?!\p{{L}})"
)


@dataclass(frozen=True)
class DeterministicRandom:
    """Pseudorandom generator seeded by ``digest``, which is specific to an entity and its ``attempt`` number."""

    digest: Column
    attempt: Column

    def below(self, bound: int, *salt: Column) -> Column:
        return pmod(xxhash64(self.digest, *salt), lit(bound)).cast("int")

    def letter(self, alphabet: str, *salt: Column) -> Column:
        return substring(lit(alphabet), self.below(len(alphabet), *salt) + 1, 1)

    @property
    def growth(self) -> Column:
        """Number of letters to add to a variable-length value after repeated collisions."""
        return floor(self.attempt / ATTEMPTS_PER_LENGTH).cast("int")


@dataclass(frozen=True)
class EntityKind:
    """Detection and pseudonymization rules for one kind of PII.

    ``normalise`` maps all variants of an entity to one canonical value, ``write`` formats a surrogate
    to match the original mention, and ``harmless`` flags false positive matches of ``pattern``.
    """

    name: str
    pattern: str | None
    normalise: Callable[[Column], Column]
    invent: Callable[[Column, DeterministicRandom], Column] | None
    write: Callable[[Column, Column], Column]
    harmless: Callable[[Column], Column] | None = None


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with ``segments``."""
    return concat_ws(
        "",
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return concat_ws("", transform(_split_characters(text), func))


def _keep_alphanumerics(text: Column) -> Column:
    return regexp_replace(text, "[^0-9A-Z]", "")


def _scramble(text: Column, rng: DeterministicRandom) -> Column:
    """Replace digits with random digits, and vowels and consonants with ones of the same script. Keep punctuation."""

    def replace_char(char: Column, index: Column) -> Column:
        expr = when(char.rlike(r"\p{N}"), rng.letter(DIGITS, index))
        for script in SCRIPTS:
            expr = expr.when(
                lit(script.vowels).contains(char), rng.letter(script.vowels, index)
            )
            expr = expr.when(
                char.rlike(script.letter), rng.letter(script.consonants, index)
            )
        return expr.when(
            char.rlike(r"\p{L}"), rng.letter(SCRIPTS[0].consonants, index)
        ).otherwise(char)

    return _map_characters(text, replace_char)


def _generate_email(value: Column, rng: DeterministicRandom) -> Column:
    tld = substring_index(value, ".", -1)
    prefix = F.left(value, length(value) - length(tld))
    return concat(_scramble(concat(repeat(lit("x"), rng.growth), prefix), rng), tld)


def _normalize_phone(mention: Column) -> Column:
    """Return the digits including the country code. Numbers without one are assumed to be North American."""
    digits = _keep_alphanumerics(mention)
    return when(mention.startswith("+"), digits).otherwise(lpad(digits, 11, "1"))


def _generate_phone(value: Column, rng: DeterministicRandom) -> Column:
    """Generate a phone number with the same country code. The area code and exchange never start with 0 or 1."""
    prefix_len = length(regexp_extract(value, COUNTRY_CODE, 0))

    def replace_digit(digit: Column, i: Column) -> Column:
        is_leading = (i == prefix_len) | (i == prefix_len + 3)
        return (
            when(i < prefix_len, digit)
            .when(is_leading, rng.letter(DIGITS[2:], i))
            .otherwise(rng.letter(DIGITS, i))
        )

    return _map_characters(value, replace_digit)


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten if the trailing check digit is valid."""
    terms = transform(
        _split_characters(reverse(digits)),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    return aggregate(
        terms, lit(0), lambda acc, term: acc + term % 10 + (term > 9).cast("int")
    )


def _is_plain_number(mention: Column) -> Column:
    """Check for ungrouped digits that fail the Luhn check, such as an order number."""
    return when(mention.rlike(r"^\d+$"), _luhn_sum(mention) % 10 != 0).otherwise(False)


def _generate_card_number(value: Column, rng: DeterministicRandom) -> Column:
    """Generate a card number with the same network and length and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string")
        )

    account = _scramble(substring(value, 3, length(value) - 3), rng)
    return let(concat(substring(value, 1, 2), account), append_check_digit)


def _generate_iban(value: Column, rng: DeterministicRandom) -> Column:
    """Generate an IBAN with the same country and format and valid check digits."""
    country = substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        numbers = transform(
            _split_characters(concat(account, country)),
            lambda char: conv(char, 36, 10).cast("int"),
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder * 100 % 97, account)

    return let(upper(_scramble(substr(value, lit(5)), rng)), build_iban)


def _generate_ssn(_: Column, rng: DeterministicRandom) -> Column:
    return format_string(
        "%03d%02d%04d", *[rng.below(bound, lit(bound)) + 1 for bound in (665, 99, 9999)]
    )


def _generate_ipv4(_: Column, rng: DeterministicRandom) -> Column:
    """Generate a unicast address outside 127.0.0.0/8 (loopback) and 10.0.0.0/8 (private)."""
    allowed_first_octets = [octet for octet in range(1, 224) if octet not in (10, 127)]
    middle_octets = [rng.below(256, lit(i)) for i in (1, 2)]
    first_octet = split(lit(" ".join(map(str, allowed_first_octets))), " ")[
        rng.below(len(allowed_first_octets))
    ]
    return concat_ws(".", first_octet, *middle_octets, rng.below(254, lit(3)) + 1)


def _generate_ipv6(value: Column, rng: DeterministicRandom) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        return when(char == ":", char).otherwise(rng.letter(f"{DIGITS}abcdef", index))

    return _map_characters(value, replace_char)


def _generate_family_name(value: Column, rng: DeterministicRandom) -> Column:
    """Generate a pronounceable name of the same script and length, preserving any gendered suffix."""

    def generate(script: Script) -> Column:
        def pick_letter(remaining: Column) -> Column:
            consonant = rng.letter(script.consonants, remaining)
            vowel = rng.letter(script.vowels, remaining)
            return when(remaining % 2 == 1, consonant).otherwise(vowel)

        suffix = regexp_extract(
            value, f"(?<=..)(?:{'|'.join(script.endings.split())})$", 0
        )
        stem_length = greatest(length(value) - length(suffix), lit(3)) + rng.growth
        return concat(
            concat_ws("", transform(sequence(stem_length, lit(1)), pick_letter)), suffix
        )

    latin, *non_latin = SCRIPTS
    return coalesce(
        *[when(value.rlike(script.letter), generate(script)) for script in non_latin],
        generate(latin),
    )


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's digits and uppercase letters with the surrogate's trailing characters."""
    replacement = F.right(surrogate, length(_keep_alphanumerics(mention)))
    return interleave(split(mention, "[0-9A-Z]"), _split_characters(replacement))


def _match_case(mention: Column, surrogate: Column) -> Column:
    is_upper = mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}")
    is_capitalized = mention.rlike(r"^\p{Lu}")
    return (
        when(is_upper, upper(surrogate))
        .when(is_capitalized, initcap(surrogate))
        .otherwise(surrogate)
    )


ENTITY_KINDS = [
    EntityKind(
        "email",
        rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++@{DOMAIN_LABEL}(?:\.{DOMAIN_LABEL}){{0,8}}\.\p{{L}}{{2,24}}+",
        lower,
        _generate_email,
        _match_case,
    ),
    EntityKind(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{4}(?: ?\d[A-Z0-9]{3}){1,5}(?: ?\d{1,3})?(?!\w)",
        _keep_alphanumerics,
        _generate_iban,
        _match_format,
    ),
    EntityKind(
        "card",
        r"(?<![\w+]|\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!\w)",
        _keep_alphanumerics,
        _generate_card_number,
        _match_format,
        _is_plain_number,
    ),
    EntityKind(
        "ssn",
        r"(?<![\w+-])\d{3}-\d{2}-\d{4}(?!\w|-\d)",
        _keep_alphanumerics,
        _generate_ssn,
        _match_format,
    ),
    EntityKind(
        "ipv4",
        rf"(?<!\w|\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
        lambda mention: regexp_replace(mention, r"\b0+(?=\d)", ""),
        _generate_ipv4,
        _match_case,
    ),
    EntityKind(
        "ipv6",
        rf"(?<![\w:])(?:(?:{HEXTET}:){{7}}|(?:{HEXTET}:){{2,6}}:(?:{HEXTET}:){{0,4}}){HEXTET}(?!:?\w)",
        lower,
        _generate_ipv6,
        _match_case,
    ),
    EntityKind(
        "phone",
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14})(?!\w|\.\d)",
        _normalize_phone,
        _generate_phone,
        _match_format,
    ),
    EntityKind(GIVEN_NAME, None, lower, None, _match_case),
    EntityKind(FAMILY_NAME, None, lower, _generate_family_name, _match_case),
]
