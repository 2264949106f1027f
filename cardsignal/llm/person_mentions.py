"""Rule-based detection of person names using word shape and context cues.

A full name is two or three capitalised words, none of which indicates an organisation or a place.
It is treated as a person only with a supporting cue: a title, a common given name or surname, a
middle initial, a word such as *Dear* before it or *said* after it, or a preceding person in a list.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    format_string,
    initcap,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from cardsignal.llm.expressions import case_when
from cardsignal.llm.person_names import (
    AMBIGUOUS_NAMES,
    FEMALE,
    FEMALE_SURNAME,
    FEMININE_ENDING,
    GIVEN_NAMES,
    LEADING_CUES,
    MALE,
    NAMES,
    NEUTRAL,
    NAME_STOPWORDS,
    PARTICLES,
    SURNAME,
    TITLES,
    TRAILING_CUES,
)

# Excludes scripts written without spaces, so that a mention can be directly adjacent to them.
WORD_CHAR = r"[0-9A-Za-zÀ-ԯ]"


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(' '.join(word.split()) for word in words)})"


_WORD_END = f"(?!{WORD_CHAR})"
_TITLE = _build_alternation(title for titles in TITLES.values() for title in titles)
_GIVEN_NAME = _build_alternation(GIVEN_NAMES[FEMALE] + GIVEN_NAMES[MALE])
_SURNAME = _build_alternation(
    name for (_, role), names in NAMES.items() if SURNAME in role for name in names
)

_CAPITALIZED_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"
_UPPERCASE_WORD = r"\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+"
_NAME = f"(?!(?:{_build_alternation(NAME_STOPWORDS)}|{_TITLE}){_WORD_END}){_CAPITALIZED_WORD}"
_NEXT_NAME_PART = (
    rf"(?: (?:\p{{Lu}}\. )?(?:{_build_alternation(PARTICLES)} ){{0,2}}{_NAME})"
)
_FULL_NAME = f"{_NAME}{_NEXT_NAME_PART}{{1,2}}+"
_TERMINATED_FULL_NAME = rf"{_FULL_NAME}(?! \p{{Lu}}\p{{Ll}})"

_CUED_NAME_PATTERNS = (
    rf"(?:{_TITLE}\.? ){{1,3}}{_NAME}{_NEXT_NAME_PART}{{0,2}}",
    rf"(?={_GIVEN_NAME}[ -]){_FULL_NAME}",
    rf"(?={_CAPITALIZED_WORD} (?:{_SURNAME}{_WORD_END}|(?![AIVX])\p{{Lu}}\. )){_TERMINATED_FULL_NAME}",
    rf"(?<=(?<!{WORD_CHAR})(?i:{_build_alternation(LEADING_CUES.split(','))}) ){_TERMINATED_FULL_NAME}",
    rf"{_TERMINATED_FULL_NAME}(?=,? {_build_alternation(TRAILING_CUES.split(','))}{_WORD_END}| <[^\s@<]++@)",
    rf"(?:(?<=: )|(?={_SURNAME},)){_NAME}, {_GIVEN_NAME}(?![ -]\p{{Lu}})",
    rf"{_GIVEN_NAME.upper()} (?!{_build_alternation(NAME_STOPWORDS).upper()}{_WORD_END}){_UPPERCASE_WORD}",
)

# Matches one person or a list of people. The leading lookarounds reject most positions early and
# avoid rescanning a long chain of hyphenated words from each of its parts.
PERSON_PATTERN = (
    r"(?=\p{Lu})(?:(?<![-'’])|(?<!\p{Lu}\p{L}{0,30}[-'’]))"
    rf"(?=\p{{Lu}}[\p{{L}}'’-]++[.,]? (?:\p{{Ll}}{{2,5}}+ ){{0,2}}\p{{Lu}})"
    rf"(?:{'|'.join(_CUED_NAME_PATTERNS)})(?:(?:,? (?:and|und|et|y|&)|,) {_TERMINATED_FULL_NAME})*+"
)
_LIST_CONTINUATION = rf",? (?:and|und|et|y|&) |, (?={_CAPITALIZED_WORD} )"
_NAME_WORD = rf"(?<!{WORD_CHAR})(?!{_TITLE}\.? )(?:{_CAPITALIZED_WORD}|{_UPPERCASE_WORD}){_WORD_END}"


def extract_name_words(text: Column) -> Column:
    """Extract the words of person names in the text as structs of ``word`` and ``kind``."""

    def parse_person(person: Column) -> Column:
        title_gender = case_when(
            (person.rlike(rf"^{_build_alternation(TITLES[gender])}\.? "), gender)
            for gender in (FEMALE, MALE)
        )
        before_comma = substring_index(person, ",", 1)

        def with_kind(word: Column) -> Column:
            role = when(
                ~before_comma.endswith(word), coalesce(title_gender, lit(NEUTRAL))
            )
            return struct(
                word.alias("word"),
                _classify_name(normalize_name_case(word), role).alias("kind"),
            )

        return transform(regexp_extract_all(person, lit(_NAME_WORD), 0), with_kind)

    person_lists = regexp_extract_all(
        text, lit(f"(?<!{WORD_CHAR}){PERSON_PATTERN}{_WORD_END}"), 0
    )
    persons = flatten(
        transform(
            person_lists, lambda person_list: split(person_list, _LIST_CONTINUATION)
        )
    )
    return array_distinct(flatten(transform(array_distinct(persons), parse_person)))


def build_name_patterns(names: Column) -> Column:
    """Build a regex for each word from ``extract_name_words`` that also matches it on its own.

    Names that are also common words match only after a title or next to another extracted word.
    """
    # Sort descending so that a hyphenated name is tried before its prefix.
    words = sort_array(array_distinct(names["word"]), asc=False)
    alternation = array_join(words, "|")
    context_template = (
        rf"(?=%1$s)(?:(?<={_TITLE}\.? |(?:%2$s),? )%1$s|%1$s(?=,? (?:%2$s){_WORD_END}))"
    )

    def build_pattern(word: Column) -> Column:
        context_pattern = format_string(context_template, word, alternation)
        return when(word.isin(AMBIGUOUS_NAMES), context_pattern).otherwise(word)

    return transform(words, build_pattern)


def normalize_name_case(word: Column) -> Column:
    """Convert an all-uppercase name to title case, leaving other names unchanged."""
    return when(word == upper(word), initcap(word)).otherwise(word)


def _classify_name(word: Column, role: Column) -> Column:
    """Return a name's script and role, e.g. ``Latin female``. Known given names override titles."""
    script = case_when((word.rlike(rf"^\p{{Is{s}}}"), s) for s in ("Cyrillic", "Greek"))
    role = coalesce(
        case_when((word.isin(names), gender) for gender, names in GIVEN_NAMES.items()),
        role,
        when(script.isNotNull() & word.rlike(FEMININE_ENDING), FEMALE_SURNAME),
        lit(SURNAME),
    )
    return concat_ws(" ", coalesce(script, lit("Latin")), role)
