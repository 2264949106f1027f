"""Extract the visible text blocks of a web page and classify them by their markup."""

import re
from collections import Counter
from html import unescape
from itertools import batched
from typing import NamedTuple

# Block zones: boilerplate, unclassified, labelled as content, inside a <main> element, or inside
# an <article> element.
FURNITURE, UNMARKED, LABELLED, MAIN, ARTICLE = range(5)

# Matches comments, declarations, elements whose content is never rendered as text, and tags.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | [!?][^>]*+(?:>|\Z)
        | (script|style|title|noscript|template|textarea|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?=\s*(?:=|/?$|[\w-]+=))|display\s*:\s*none""", re.IGNORECASE
)

# Class, id or role keywords that indicate boilerplate. Ads and comments never wrap an article.
_AD_COMMENT_KEYWORDS = "ad|advert|advertisement|comment|sponsor|sponsored"
_BOILERPLATE_KEYWORDS = f"""{_AD_COMMENT_KEYWORDS}|banner|breadcrumb|complementary|consent|contentinfo|cookie|footer
    |masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related
    |share|sidebar|social|subscribe|widget"""

# Keywords that only describe a boilerplate element's position or structure.
_QUALIFIERS = """area|article|bar|block|body|bottom|box|button|container|form|item|left|link|list
    |main|page|post|reader|right|section|site|slot|thread|top|user|wrap|wrapper|[0-9]+"""


def _compile_label_pattern(words: str) -> re.Pattern:
    """Compile a regex for labels that contain one of ``words``.

    Every other part of the label must be a qualifier or a boilerplate keyword.
    """
    token = f"(?:{_BOILERPLATE_KEYWORDS}|{_QUALIFIERS})s?(?![a-z0-9])"
    lookahead = rf"(?=[\w-]*?(?<![a-z])(?:{words})s?(?![a-z]))"
    return re.compile(
        rf"(?<![\w-]){lookahead}{token}(?:[_-]+{token})*+(?![\w-])", re.VERBOSE
    )


_INTRUSION_LABEL, _FURNITURE_LABEL = map(
    _compile_label_pattern, (_AD_COMMENT_KEYWORDS, _BOILERPLATE_KEYWORDS)
)
_BOILERPLATE_WORD = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:{_BOILERPLATE_KEYWORDS})s?(?![a-z])",
    re.VERBOSE,
)

# Class, id or role keywords that suggest content.
_CONTENT_LABEL = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)

_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

_SENTENCE_END = re.compile(r"""[.!?。]["'”’)]*$""")


class _ElementContext(NamedTuple):
    """Classification context that a text node inherits from its ancestor elements.

    ``suspects`` holds the ids of ancestors below the nearest ``main`` or ``article`` that look like
    boilerplate but may wrap the article. ``is_shaded`` is true for an ``article`` that is itself
    suspected boilerplate or is nested inside it.
    """

    zone: int = UNMARKED
    suspects: tuple[int, ...] = ()
    in_main: bool = False
    article: int = 0
    is_shaded: bool = False


def extract_blocks(html: str) -> list[tuple[int, str]]:
    """Return (zone, text) for every block, in document order. Malformed markup is tolerated.

    Character references are decoded and whitespace is collapsed. If the page marks its article or
    main content, everything outside it is classified as boilerplate. Otherwise, the longest block
    is never treated as boilerplate just because of an enclosing form or a layout class keyword.
    """
    stack = [("", _ElementContext())]
    depth: Counter[str] = Counter()
    blocks: list[tuple[_ElementContext, list[str]]] = []
    is_new_block = True

    def close_tag(tag: str) -> None:
        target_depth = depth[tag] - 1
        while depth[tag] > target_depth >= 0:
            depth[stack.pop()[0]] -= 1

    tokens = _MARKUP.split(html) + [None] * _MARKUP.groups
    for element_id, (text, _, slash, tag, attributes) in enumerate(
        batched(tokens, 5), start=1
    ):
        if text:
            ctx = stack[-1][1]
            if is_new_block or blocks[-1][0] != ctx:
                blocks.append((ctx, []))
            blocks[-1][1].append(unescape(text))
            is_new_block = False
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            is_new_block = True
            close_tag("p")
        if tag in _VOID_TAGS:
            if tag == "br" and blocks:
                blocks[-1][1].append(" ")
        elif slash:
            close_tag(tag)
        elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
            if tag == stack[-1][0] and tag in _IMPLICITLY_CLOSED_TAGS:
                close_tag(tag)
            stack.append(
                (tag, _child_context(tag, attributes, stack[-1][1], element_id))
            )
            depth[tag] += 1

    texts = [
        (ctx, text)
        for ctx, parts in blocks
        if (text := " ".join("".join(parts).split()))
    ]
    candidates = [(ctx, text) for ctx, text in texts if ctx.zone != FURNITURE]
    candidates = [(ctx, text) for ctx, text in candidates if ctx.in_main] or candidates
    content = set(
        _article_blocks(candidates)
        or _non_article_blocks(candidates, "article" in depth)
    )
    return [
        (ctx.zone if (ctx, text) in content else FURNITURE, text) for ctx, text in texts
    ]


def _child_context(
    tag: str, attributes: str, parent: _ElementContext, number: int
) -> _ElementContext:
    """Derive an element's context from its tag, attributes and parent context."""
    if tag in ("html", "body"):
        return parent
    if tag == "main":
        return _ElementContext(
            max(parent.zone, MAIN), in_main=True, article=parent.article
        )
    is_site_header = tag == "header" and parent.zone in (UNMARKED, MAIN)
    if parent.zone == FURNITURE or tag in _BOILERPLATE_TAGS or is_site_header:
        return _ElementContext(FURNITURE)

    is_suspect = tag == "form"
    if attributes:
        labels = " ".join(_LABEL_ATTRIBUTES.findall(attributes)).lower()
        if _HIDDEN.search(attributes) or _INTRUSION_LABEL.search(labels):
            return _ElementContext(FURNITURE)
        # In <main> or <article>, a keyword mixed with other words is a topic, e.g. "market-share".
        in_content = parent.zone >= MAIN or tag == "article"
        is_suspect |= bool(
            (_FURNITURE_LABEL if in_content else _BOILERPLATE_WORD).search(labels)
        )
        if parent.zone == UNMARKED and _CONTENT_LABEL.search(labels):
            parent = parent._replace(zone=LABELLED)
    if tag == "article":
        is_suspect_article = is_suspect or parent.is_shaded or bool(parent.suspects)
        return _ElementContext(ARTICLE, (), parent.in_main, number, is_suspect_article)
    return (
        parent._replace(suspects=(*parent.suspects, number)) if is_suspect else parent
    )


def _article_blocks(
    blocks: list[tuple[_ElementContext, str]],
) -> list[tuple[_ElementContext, str]]:
    """Return the blocks of all articles whose ``is_shaded`` flag matches the longest article's.

    Returns no blocks if the longest article is only a teaser, i.e. shorter than a single block in
    the ``MAIN`` zone.
    """
    clean = [(ctx, text) for ctx, text in blocks if not ctx.suspects]
    sizes = Counter()
    for ctx, text in clean:
        if ctx.zone == ARTICLE:
            sizes[ctx] += len(text)
    longest = max(sizes, key=lambda ctx: (sizes[ctx], not ctx.is_shaded), default=None)
    if not longest or any(
        ctx.zone == MAIN and len(text) > sizes[longest] for ctx, text in clean
    ):
        return []
    return [
        (ctx, text)
        for ctx, text in clean
        if ctx in sizes and ctx.is_shaded == longest.is_shaded
    ]


def _non_article_blocks(
    blocks: list[tuple[_ElementContext, str]], has_article: bool
) -> list[tuple[_ElementContext, str]]:
    """Return the content blocks outside articles.

    Suspected boilerplate elements that contain the longest block are treated as layout wrappers.
    If there is labelled content, an unlabelled block is kept only if it ends like a sentence or is
    longer than every labelled block.
    """
    rest = [(ctx, text) for ctx, text in blocks if ctx.zone != ARTICLE]
    longest, _ = max(
        rest,
        key=lambda b: (len(b[1]), -len(b[0].suspects)),
        default=(_ElementContext(), ""),
    )
    wrapper_ids = set(longest.suspects if longest.in_main or not has_article else ())
    clean = [(ctx, text) for ctx, text in rest if wrapper_ids.issuperset(ctx.suspects)]
    max_labelled_len = max(
        (len(text) for ctx, text in clean if ctx.zone == LABELLED), default=0
    )
    return [
        (ctx, text)
        for ctx, text in clean
        if ctx.zone != UNMARKED
        or len(text) > max_labelled_len
        or _SENTENCE_END.search(text)
    ]
