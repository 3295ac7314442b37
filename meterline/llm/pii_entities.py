"""Detect PII mentions in text and normalize them to identify those of the same entity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    upper,
    when,
)

from meterline.llm.columns import bind

GivenNames = Mapping[str, Sequence[str]]

# Common given names, grouped by gender and script.
GIVEN_NAMES: GivenNames = {
    "female, Latin": (
        "Alice Amelia Ana Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria María Marie "
        "Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    "male, Latin": (
        "Ahmed Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John "
        "José Joseph Juan Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed Oliver Paul "
        "Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    "female, Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "male, Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    "female, Greek": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "male, Greek": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a name.
_TITLES = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora"
    "|Господин|Госпожа"
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_NAME_WORD = r"\p{Lu}['’]?\p{L}*\p{Ll}"

# PII kinds detected by format. If several patterns match, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,253}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
    ),
    "secret": (
        r"AKIA[0-9A-Z]{16}|(?=[A-Za-z0-9]{20})(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]++"
    ),
}
NUMBER_KINDS = ("card", "social_security", "phone")

# One- and two-digit calling codes are listed; all others have three. A trunk prefix may follow.
_COUNTRY_CODE = r"\A\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?"


def build_mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a per-row regular expression that matches the PII mentions in ``text``.

    A name is detected after an honorific, or as a given name followed by capitalized words. Each
    word of the name then counts as a mention anywhere in the text, even on its own.
    """
    given_name_pattern = "|".join(
        rf"\Q{name}\E" for group in given_names.values() for name in group
    )
    name_prefix = rf"(?:(?:{_TITLES}) ){{1,3}}|(?=(?:{given_name_pattern}) \p{{Lu}})"
    full_name = rf"(?=\p{{Lu}}){_START}(?:{name_prefix})({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,3}})"

    def add_uppercase_variant(word: Column) -> Column:
        return concat_ws("|", word, upper(word))

    names = regexp_extract_all(text, lit(full_name + _END), 1)
    words = array_distinct(flatten(transform(names, lambda name: split(name, "[ -]"))))
    alternatives = concat_ws(
        "|",
        lit("|".join(PII_PATTERNS.values())),
        transform(words, add_uppercase_variant),
    )
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    """Return a ``PII_PATTERNS`` key or ``name``; null if a card number fails the Luhn check."""
    is_invalid_card = mention.rlike(rf"\A(?:{PII_PATTERNS['card']})\z") & (
        luhn_checksum(extract_digits(mention)) != 0
    )
    kind = when(is_invalid_card, lit(None))
    for name, pattern in PII_PATTERNS.items():
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
    return kind.otherwise("name")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Lowercase a mention or strip its separators and country code, depending on its ``kind``."""
    return (
        when(
            kind == "phone", extract_digits(regexp_replace(mention, _COUNTRY_CODE, ""))
        )
        .when(kind.isin(*NUMBER_KINDS), extract_digits(mention))
        .when((kind == "secret") & ~is_hexadecimal(mention), mention)
        .otherwise(lower(mention))
    )


def is_hexadecimal(text: Column) -> Column:
    """Check whether the text consists of hexadecimal digits, optionally separated by colons."""
    return text.rlike(r"\A[0-9A-Fa-f:]+\z")


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, r"\D", "")


def split_characters(text: Column) -> Column:
    """Split the text into an array of code points."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string, which is 0 for a valid card number."""

    def compute_term(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = bind(
        reverse(digits), lambda text: transform(split_characters(text), compute_term)
    )
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10
