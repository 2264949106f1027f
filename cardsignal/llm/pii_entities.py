"""Detect PII with regular expressions and resolve each mention to its entity.

A *mention* is a text span: an optional cue that is preserved, such as ``password=`` or a country
code, followed by the value. The *entity* is the value's kind and its canonical form, which is
shared by all formatting variants of that value.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from cardsignal.llm.expressions import case_when
from cardsignal.llm.person_mentions import (
    WORD_CHAR,
    PERSON_PATTERN,
    build_name_patterns,
    normalize_name_case,
)


@dataclass(frozen=True)
class EntityFormat:
    """Patterns for one format of an entity kind. ``tail`` is a lookahead, not part of the mention."""

    kind: str
    value: str
    cue: str = ""
    tail: str = ""


# Scripts from Thai (U+0E00) onward put no spaces around an address, so a script change ends it.
_SPACED_SCRIPT_CHAR = r"[\p{L}\p{N}&&[^\x{E00}-\x{1DFF}\x{2E80}-\x{10FFFF}]]"
_UNSPACED_SCRIPT_CHAR = r"[\p{L}&&[\x{E00}-\x{1DFF}\x{2E80}-\x{10FFFF}]]"
_LOCAL_PART_CHAR = f"[{_SPACED_SCRIPT_CHAR}._%+'-]"
# Match a local part only at the start of a character run (ignoring leading punctuation) or at the
# end of the previous mention, so that a long run without an @ is scanned only once.
_LOCAL_PART_START = (
    rf"(?:(?<=(?:(?<!{_LOCAL_PART_CHAR})|\G)[.%+'-]{{0,8}})|(?<=[.-]{{8}}))"
)
_LOCAL_PART = rf"{_LOCAL_PART_START}[{_SPACED_SCRIPT_CHAR}_]{_LOCAL_PART_CHAR}*+|(?<!{_UNSPACED_SCRIPT_CHAR}){_UNSPACED_SCRIPT_CHAR}++"
_DOMAIN = (
    rf"{_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}.-]*\.[{_SPACED_SCRIPT_CHAR}&&\p{{L}}]{{2,}}+"
    rf"|{_UNSPACED_SCRIPT_CHAR}[{_UNSPACED_SCRIPT_CHAR}.]*\.(?:[a-z]{{2,}}+|{_UNSPACED_SCRIPT_CHAR}{{2,}}+)"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"

_SECRET_NAME = r"""(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
# An unquoted value extends to the next whitespace, excluding trailing sentence or list punctuation.
_UNQUOTED_VALUE = r"""\S{5,}(?<![.,;:?)\]}>"'])"""
# Code expressions are not secrets: calls, and identifiers with dots or underscores but no digits.
_FUNCTION_CALL = r"""[A-Za-z_][\w.]*+[(\[](?:["']|\S*[)\],;:](?!\S)|(?!\S))"""
_VARIABLE = r"[A-Za-z]*+[._][A-Za-z_.]*[A-Za-z][,;)]?(?!\S)"
# Colons also occur in prose, so a value after a colon must contain a digit.
_ASSIGNMENT = rf"""(?:=(?! ++{_VARIABLE})|:(?= *+[^\s\d]*+\d)) {{0,3}}+(?!{_FUNCTION_CALL})["']?+"""
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----\s*+"

# The first matching format is used. Values have no maximum length unless their standard sets one.
ENTITY_FORMATS = (
    EntityFormat("email", f"(?:{_LOCAL_PART})@(?:{_DOMAIN})"),
    EntityFormat("secret", "[0-9A-Z]{16}", cue="A[KS]IA"),
    EntityFormat(
        "secret", r"[\w-]{20,}", cue="gh[pousr]_|xox[abps]-|[sp]k_(?:live|test)_|sk-"
    ),
    *(
        EntityFormat(
            "secret",
            rf"(?:[^{quote}\\\n]++|\\.)++",
            f"{_SECRET_NAME}[=:] {{0,3}}{quote}",
            tail=quote,
        )
        for quote in "\"'"
    ),
    EntityFormat("secret", _UNQUOTED_VALUE, cue=_SECRET_NAME + _ASSIGNMENT),
    EntityFormat(
        "secret",
        r"[\w.~+/-]{7,}[\w+/]=*+",
        cue="(?i:authorization: *+(?:bearer|basic)) ++",
    ),
    EntityFormat(
        "secret", r"(?:[^-]++|-(?!----))++", _PRIVATE_KEY_HEADER, tail="-----END"
    ),
    EntityFormat(
        "secret", r"[\w+/]{16,}+(?:\n[\w+/=]++(?! ))*+", cue=_PRIVATE_KEY_HEADER
    ),
    EntityFormat("secret", r"[^\s/]+", cue=r"[a-z][a-z0-9+]*+://[^\s:/@]*+:", tail="@"),
    EntityFormat(
        "iban",
        r"[A-Z]{2}\d\d(?=(?:[A-Z ]{0,7}\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?<=\d[A-Z]{0,3})(?<=[A-Z0-9 ]{15})",
    ),
    EntityFormat("card", r"\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    EntityFormat("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityFormat("ssn", r"\d{3}-\d\d-\d{4}"),
    EntityFormat(
        "phone",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
        cue=r"(?:\+?1[ .-]?)?",
    ),
    EntityFormat("phone", r"\d{3} ?\d{3}[ -]?\d{4}", cue=r"\+1 ?"),
    EntityFormat("phone", r"(?<!\d )[2-9]\d\d \d{3}[ -]\d{4}"),
    EntityFormat(
        "phone",
        r"(?:\(\d{1,4}\) ?)?(?=(?:\d[ -]?){7})\d++(?:[ -]\d++(?![A-Za-z]|\.\d))*+",
        cue=r"\+[2-9]\d{0,2}[ -]|\+[2-9]\d",
    ),
)

# Kinds whose separators are formatting only, and kinds that are case-insensitive.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6")

_ANY_FORMAT_PATTERN = "|".join(
    f"(?:{fmt.cue})(?:{fmt.value})(?={fmt.tail})" for fmt in ENTITY_FORMATS
)

# No mention starts with an ordinary lowercase word, so rejecting those early avoids most matching.
_ORDINARY_WORD = r"[a-zß-ÿ]++[.,]?\s++[^=:]"
_OPEN = f"(?<!{WORD_CHAR})(?![\\s.,]|{_ORDINARY_WORD})(?:"
_CLOSE = f")(?!{WORD_CHAR})"


def has_mention(text: Column) -> Column:
    """Return whether the text contains any PII mention."""
    return coalesce(
        text.rlike(f"{_OPEN}{_ANY_FORMAT_PATTERN}|{PERSON_PATTERN}{_CLOSE}"), lit(False)
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a per-document regex matching all entity formats and the document's name words."""
    alternatives = concat_ws("|", lit(_ANY_FORMAT_PATTERN), build_name_patterns(names))
    return concat(lit(_OPEN), alternatives, lit(_CLOSE))


def parse_mention(mention: Column, names: Column) -> Column:
    """Parse a mention into a struct of ``kind`` and ``value``, excluding the cue."""

    def to_struct(kind: Column, value: Column) -> Column:
        return struct(kind.alias("kind"), value.alias("value"))

    patterns = [(fmt.kind, f"^(?:{fmt.cue})({fmt.value})$") for fmt in ENTITY_FORMATS]
    name_kind = get(F.filter(names, lambda name: name["word"] == mention), 0)["kind"]
    return case_when(
        (
            mention.rlike(pattern),
            to_struct(lit(kind), regexp_extract(mention, pattern, 1)),
        )
        for kind, pattern in patterns
    ).otherwise(to_struct(coalesce(name_kind, lit("secret")), mention))


def canonicalize(kind: Column, value: Column) -> Column:
    """Return the canonical form shared by all formatting variants of a value."""
    return (
        when(kind.isin(*GROUPED_KINDS), regexp_replace(value, "[^0-9A-Z]", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(value))
        .when(kind.contains(" "), normalize_name_case(value))
        .otherwise(value)
    )
