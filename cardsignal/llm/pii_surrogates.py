"""Keyed PII surrogates that preserve the type, gender, script and format of the original values."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    get,
    initcap,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from cardsignal.llm.expressions import split_chars, case_when, let
from cardsignal.llm.person_names import NAME_SUFFIXES, NAMES, SYLLABLE_LETTERS
from cardsignal.llm.pii_entities import CASE_INSENSITIVE_KINDS, GROUPED_KINDS
from cardsignal.operators.small import create_small_df

# The first and last character of each alphabet within which a character is replaced: digits, Latin,
# accented Latin, Greek, Cyrillic, Hebrew, Arabic, Devanagari, the two kana, Han and Hangul.
ALPHABET_RANGES = (
    "09",
    "az",
    "AZ",
    "àö",
    "αω",
    "ая",
    "את",
    "اغ",
    "कह",
    "ぁん",
    "ァン",
    "一龥",
    "가힣",
)

# Number of attempts that sample from the common name lists before falling back to synthetic names.
COMMON_NAME_ATTEMPTS = 6

# Failed attempts before a surrogate grows by one syllable or digit, so unused values never run out.
ATTEMPTS_PER_SYLLABLE = 10
ATTEMPTS_PER_DIGIT = 24


def propose_surrogate(
    key: Column, kind: Column, entity: Column, attempt: Column
) -> Column:
    """Return an entity's canonical surrogate for the given attempt. It may already be in use."""
    padded_entity = concat(
        entity, repeat(lit("0"), (attempt / ATTEMPTS_PER_DIGIT).cast("int"))
    )

    def generate_for_kind(seed: Column) -> Column:
        return case_when(
            [
                (kind == "email", _generate_email(key, entity, seed, attempt)),
                (kind == "ipv4", _generate_ipv4(entity, seed, attempt)),
                (
                    kind == "card",
                    _with_luhn_digit(
                        _randomize_characters(padded_entity, seed, keep=1)
                    ),
                ),
                (
                    kind == "iban",
                    _with_iban_check_digits(
                        _randomize_characters(padded_entity, seed, keep=2)
                    ),
                ),
                (kind.contains(" "), _generate_name(kind, seed, attempt)),
            ]
        ).otherwise(_randomize_characters(padded_entity, seed))

    return let(
        hmac_sha256(key, concat_ws("\n", kind, entity, attempt)), generate_for_kind
    )


def format_surrogate(kind: Column, original: Column, surrogate: Column) -> Column:
    """Apply the separators and letter case of the original value to a canonical surrogate."""

    def append_character(acc: Column, character: Column) -> Column:
        num_consumed = length(regexp_replace(acc, "[^0-9A-Z]", ""))
        replacement = when(
            character.rlike("[0-9A-Z]"), substring(surrogate, num_consumed + 1, 1)
        )
        return concat(acc, coalesce(replacement, character))

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    suffix = substr(surrogate, regexp_count(original, lit("[0-9A-Z]")) + 1)
    grouped = concat(
        aggregate(split_chars(original), lit(""), append_character), suffix
    )
    cased = array_join(
        zip_with(split_chars(original), split_chars(surrogate), match_case), ""
    )
    return (
        when(kind.isin(*GROUPED_KINDS), grouped)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), cased)
        .when(kind.contains(" ") & (original == upper(original)), upper(surrogate))
        .otherwise(surrogate)
    )


def pad_hmac_key(spark: SparkSession, key: str) -> Column:
    """Return the inner and outer padded keys for ``hmac_sha256``.

    Uses a scalar subquery because a literal would expose the key in query plans.
    """
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    pads = tuple(bytes(byte ^ pad for byte in block) for pad in (0x36, 0x5C))
    key_df = create_small_df(spark, [pads], "inside binary, outside binary")
    return key_df.select(struct("*")).scalar()


def hmac_sha256(key: Column, message: Column) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) hex digest, using a key from ``pad_hmac_key``."""
    inner_digest = sha2(concat(key["inside"], message.cast("binary")), 256)
    return sha2(concat(key["outside"], unhex(inner_digest)), 256)


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    """Return a pseudorandom index below ``num_choices``, independent for each seed and position."""
    digest = sha2(concat(seed, position.cast("string")), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % num_choices).cast(
        "int"
    )


def _randomize_characters(text: Column, seed: Column, keep: int = 0) -> Column:
    """Replace each letter and digit after the first ``keep`` with one from the same alphabet."""

    def replace_character(
        character: Column, position: Column, is_hex: Column
    ) -> Column:
        alphabets = split(lit(" ".join(ALPHABET_RANGES)), " ")
        matches = F.filter(
            alphabets, lambda a: character.between(a.substr(1, 1), a.substr(2, 1))
        )
        alphabet = coalesce(
            when(character.between("a", "f") & is_hex, "af"),
            get(matches, 0),
            when(character.rlike(r"\p{IsGreek}"), "αω"),
            when(character.rlike(r"\p{IsCyrillic}"), "ая"),
            when(character.rlike(r"[\p{L}\p{N}]"), "az"),
        )

        def sample_character(bounds: Column) -> Column:
            first = F.ascii(bounds)
            last = F.ascii(substring(bounds, 2, 1))
            code_point = first + _random_index(seed, position, last - first + 1)
            return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        return coalesce(
            when(position >= keep, let(alphabet, sample_character)), character
        )

    def replace_all(is_hex: Column) -> Column:
        return transform(
            split_chars(text), lambda char, i: replace_character(char, i, is_hex)
        )

    return array_join(let(text.rlike("^[0-9a-f:]{8,}$"), replace_all), "")


def _generate_email(
    key: Column, address: Column, seed: Column, attempt: Column
) -> Column:
    """Generate an email address, preserving the TLD and mapping each domain consistently."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*)@(.*)(\..*)", n) for n in (1, 2, 3)
    )
    padding = repeat(lit("0"), (attempt / ATTEMPTS_PER_DIGIT).cast("int"))
    new_domain = let(
        hmac_sha256(key, domain),
        lambda domain_seed: _randomize_characters(domain, domain_seed),
    )
    return concat(
        _randomize_characters(concat(local_part, padding), seed),
        lit("@"),
        new_domain,
        tld,
    )


def _generate_ipv4(address: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address. Only early attempts preserve each octet's digit count."""
    preserve_length = attempt < ATTEMPTS_PER_DIGIT

    def replace_octet(octet: Column, position: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), length(octet))
        num_choices = element_at(lit([9, 90, 155]), length(octet))
        same_length_octet = min_value + _random_index(seed, position, num_choices)
        return (
            when(preserve_length, same_length_octet)
            .otherwise(_random_index(seed, position, lit(256)))
            .cast("string")
        )

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _generate_name(kind: Column, seed: Column, attempt: Column) -> Column:
    """Generate a one-word name of the same script and role: common at first, then synthetic."""

    def sample_from(pools: dict[tuple[str, str], str], position: Column) -> Column:
        candidates = case_when(
            (kind == " ".join(pool_key), words) for pool_key, words in pools.items()
        )
        return let(
            split(candidates, " "),
            lambda pool: get(pool, _random_index(seed, position, size(pool))),
        )

    consonants, vowels = (
        {pool_key: SYLLABLE_LETTERS[pool_key[0]][i] for pool_key in NAME_SUFFIXES}
        for i in (0, 1)
    )
    positions = sequence(lit(1), (attempt / ATTEMPTS_PER_SYLLABLE).cast("int") + 2)
    syllables = transform(
        positions, lambda n: concat(sample_from(consonants, n), sample_from(vowels, -n))
    )
    synthetic_name = initcap(
        concat_ws("", syllables, sample_from(NAME_SUFFIXES, lit(0)))
    )
    common_name = sample_from(
        {pool_key: " ".join(names) for pool_key, names in NAMES.items()}, lit(0)
    )
    return coalesce(when(attempt < COMMON_NAME_ATTEMPTS, common_name), synthetic_name)


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of a card number with a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "123456789", "246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        weighted = transform(split_chars(reverse(payload)), weight_digit)
        total = aggregate(weighted, lit(0), lambda acc, digit: acc + digit)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return let(regexp_replace(number, ".$", ""), append_check_digit)


def _with_iban_check_digits(number: Column) -> Column:
    """Set the check digits (characters 3 and 4) so that the IBAN passes mod-97 validation."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def set_check_digits(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        account = substr(iban, lit(5))
        remainder = aggregate(
            split_chars(concat(account, country, lit("00"))), lit(0), update_remainder
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(number, set_check_digits)
