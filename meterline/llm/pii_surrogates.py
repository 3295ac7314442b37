"""Generate format-preserving surrogate values for PII."""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    repeat,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.columns import bind, lookup_constant
from meterline.llm.pii_entities import (
    NUMBER_KINDS,
    GivenNames,
    split_characters,
    extract_digits,
    is_hexadecimal,
    luhn_checksum,
)

# Replacement alphabet for each character class; the first matching pattern is used. Vowels
# and consonants have separate alphabets so that generated names stay pronounceable.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[A-Z]": string.ascii_uppercase,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文山田中",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたなはまやら",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタナハマヤラ",
    r"\p{IsHangul}": "김이박최정강조윤장임민서준현지수",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Gender-specific surname suffixes.
_GENDERED_ENDINGS = "ова|ева|ина|ская|ов|ев|ин|ский|ová|ska|ski|dóttir|ος|ης|ας|ου"

# Digits that keep a number valid, by kind and zero-based position. Other positions allow any digit.
_VALID_DIGITS = {
    "phone:0": "23456789",
    "phone:3": "23456789",
    "social_security:0": "1234578",
    "social_security:4": "123456789",
    "social_security:8": "123456789",
}

_AlphabetSelector = Callable[[Column, Column], Column]


def build_given_name_mapping(given_names: GivenNames, key: str) -> dict[str, str]:
    """Build a lowercase, one-to-one mapping from each given name to another in the same group."""
    mapping = {}
    for group in given_names.values():
        names = {name.lower() for name in group}
        if len(names) < 2 or not names.isdisjoint(mapping):
            raise ValueError(
                "Each group needs at least two given names that no other group has"
            )
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def generate_surrogate_candidate(
    kind: Column, entity: Column, key: str, attempt: int, extra_length: int
) -> Column:
    """Generate a deterministic surrogate candidate for an entity from ``key`` and ``attempt``.

    The candidate preserves the entity's length and script. Names keep their gendered suffix,
    access keys their prefix, and cards their network and a valid checksum. Other numbers follow
    their issuing rules. ``extra_length`` adds that many characters, expanding the candidate space
    once a format is exhausted.
    """

    def build_candidate(digest: Column) -> Column:
        def randomize(
            text: Column, alphabet_selector: _AlphabetSelector = _select_alphabet
        ) -> Column:
            padded = concat(repeat(left(text, lit(1)), extra_length), text)
            return _randomize_characters(padded, digest, alphabet_selector)

        def generate_octet(text: Column, position: Column) -> Column:
            if extra_length:
                return _hash_to_index(digest, position, 256 * extra_length)
            limits = array(*map(lit, (0, 10, 100, 256)))
            low = limits[length(text) - 1]
            high = limits[length(text)]
            return low + _hash_to_index(digest, position, high - low)

        def select_valid_digits(_: Column, position: Column) -> Column:
            lookup_key = concat_ws(":", kind, position.cast("string"))
            return coalesce(
                lookup_constant(lookup_key, _VALID_DIGITS), lit(string.digits)
            )

        def append_check_digit(digits: Column) -> Column:
            check_digit = (10 - luhn_checksum(concat(digits, lit("0")))) % 10
            return concat(digits, check_digit.cast("string"))

        def extract_affix(target_kind: str, pattern: str) -> Column:
            return when(
                kind == target_kind, regexp_extract(entity, pattern, 0)
            ).otherwise("")

        prefix = extract_affix("secret", r"\AAKIA")
        suffix = extract_affix("name", rf"(?<=..)(?:{_GENDERED_ENDINGS})\z")
        stem = substr(left(entity, length(entity) - length(suffix)), length(prefix) + 1)
        local_part, domain = (substring_index(entity, "@", side) for side in (1, -1))
        account = randomize(substr(entity, lit(3)), select_valid_digits)
        card = bind(concat(left(entity, lit(1)), account), append_check_digit)
        preserve_hex = kind.isin("ipv6", "secret") & is_hexadecimal(entity)
        return (
            when(
                kind == "ipv4",
                array_join(transform(split(entity, r"\."), generate_octet), "."),
            )
            .when(
                kind == "email",
                concat_ws(
                    "@", randomize(local_part), _generate_surrogate_domain(domain, key)
                ),
            )
            .when(kind == "card", card)
            .when(kind.isin(*NUMBER_KINDS), randomize(entity, select_valid_digits))
            .when(preserve_hex, randomize(entity, _select_hex_alphabet))
            .otherwise(concat(prefix, randomize(stem), suffix))
        )

    return bind(
        _keyed_digest(key, concat_ws(":", lit(str(attempt)), kind, entity)),
        build_candidate,
    )


def _generate_surrogate_domain(domain: Column, key: str) -> Column:
    """Generate a surrogate domain with the same TLD, shared by all addresses at ``domain``."""
    tld = regexp_extract(domain, r"\.[^.]+\z", 0)
    host = left(domain, length(domain) - length(tld))
    digest = _keyed_digest(key, concat(lit("domain:"), domain))
    return concat(
        bind(digest, lambda seed: _randomize_characters(host, seed, _select_alphabet)),
        tld,
    )


def _hash_to_index(
    digest: Column, position: Column, num_choices: Column | int
) -> Column:
    return pmod(xxhash64(digest, position), lit(num_choices)).cast("int")


def _randomize_characters(
    text: Column, digest: Column, alphabet_selector: _AlphabetSelector
) -> Column:
    """Replace each character with a pseudorandom one from its alphabet, if it has an alphabet."""

    def replace_character(character: Column, position: Column) -> Column:
        def sample_character(alphabet: Column) -> Column:
            return substr(
                alphabet, _hash_to_index(digest, position, length(alphabet)) + 1, lit(1)
            )

        return coalesce(
            bind(alphabet_selector(character, position), sample_character), character
        )

    return concat_ws("", transform(split_characters(text), replace_character))


def _keyed_digest(key: str, message: Column) -> Column:
    inner_key, outer_key = (
        hmac.digest(key.encode(), label, "sha256").hex()
        for label in (b"inner", b"outer")
    )
    return sha2(concat(lit(outer_key), sha2(concat(lit(inner_key), message), 256)), 256)


def _select_alphabet(character: Column, _: Column) -> Column:
    return coalesce(
        *(
            when(character.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        )
    )


def _select_hex_alphabet(character: Column, _: Column) -> Column:
    return when(character != ":", "0123456789abcdef")


def format_surrogate(
    mention: Column, kind: Column, entity: Column, surrogate: Column
) -> Column:
    """Apply the mention's separators, country code and letter case to the entity's surrogate."""
    digits = extract_digits(mention)
    number = concat(left(digits, length(digits) - length(entity)), surrogate)
    return (
        when(
            kind.isin(*NUMBER_KINDS),
            interleave(split(mention, r"\d"), split_characters(number)),
        )
        .when((mention == upper(mention)) & (mention != entity), upper(surrogate))
        .when(kind.isin("name", "email"), _match_case(mention, surrogate))
        .otherwise(surrogate)
    )


def _match_case(template: Column, text: Column) -> Column:
    """Uppercase ``text`` at each position where ``template`` has an uppercase letter."""

    def apply_case(template_char: Column, character: Column) -> Column:
        return when(template_char.rlike(r"\p{Lu}"), upper(character)).otherwise(
            character
        )

    return concat_ws(
        "", zip_with(split_characters(template), split_characters(text), apply_case)
    )


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments`` and ``values`` alternately until both arrays are exhausted."""
    return concat_ws(
        "",
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
    )
