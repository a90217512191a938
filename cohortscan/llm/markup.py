"""Extract visible text blocks from HTML and classify them as main content or boilerplate."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Content zones, ordered by how strongly the enclosing markup indicates main content.
UNMARKED, MAIN, ARTICLE = range(3)
# Weights for boilerplate text when locating the main content. Forms and compound names such as
# 'right-sidebar' often wrap the whole page, whereas a plain 'nav' or 'ad' rarely does.
HIDDEN, PLAIN, DOUBTFUL = 0.0, 0.05, 0.25
# Word-count multiplier and fixed bonus for text in an article or main element.
_MARKED_WEIGHT, _MARKED_BONUS = 4, 100

# Matches comments, non-content elements, tags and declarations, any of which may be unclosed.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LAYOUT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories: void, inline, and implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = _BOILERPLATE_TAGS | {"article", "main"}
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
# Class name prefixes that describe a wrapper, as in 'has-sidebar'.
_MODIFIERS = frozenset("category has is no tag with without".split())


class Fence:
    """A boilerplate container. ``credit`` is its content weight multiplied by its ancestors'."""

    def __init__(self, parent: "Fence | None" = None, weight: float = 1.0):
        self.outer = parent
        self.credit = weight * parent.credit if parent else weight


class BlockContext(NamedTuple):
    """A block's content zone, innermost boilerplate container and eligibility as main content.

    Inside unambiguous boilerplate, only article and main elements are eligible.
    """

    zone: int
    fence: Fence
    eligible: bool


def _get_content_weight(tag: str, attrs: dict[str, str], in_article: bool) -> float:
    """Return an element's content weight, which is 1 unless it is hidden or likely boilerplate."""
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return HIDDEN
    weights = (
        {tag: DOUBTFUL if tag == "form" else PLAIN} if tag in _BOILERPLATE_TAGS else {}
    )
    for key in ("class", "id", "role"):
        for parts in (re.split("[-_]+", name) for name in attrs.get(key, "").split()):
            # In an article, these ids are heading anchors that describe the topic, not the layout.
            is_anchor = (
                in_article and key == "id" and (len(parts) > 1 or tag in _HEADING_TAGS)
            )
            if not is_anchor and parts[0] not in _MODIFIERS:
                # On an article, a name like 'comments-open' describes state, not the element type.
                for word in {
                    parts[-1],
                    parts[0] if tag != "article" else None,
                } & _BOILERPLATE_NAMES:
                    is_unambiguous = len(parts) == 1 or word.startswith("comment")
                    weights[word] = min(
                        weights.get(word, 1), PLAIN if is_unambiguous else DOUBTFUL
                    )
    if in_article:
        # Keep an article's header, since it contains the headline.
        weights.pop("header", None)
    return min(weights.values(), default=1)


def _get_child_context(parent: BlockContext, tag: str, raw_attrs: str) -> BlockContext:
    if tag in ("html", "body"):
        return parent
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    weight = _get_content_weight(tag, attrs, parent.zone == ARTICLE)
    if weight != HIDDEN and (tag == "main" or attrs.get("role") == "main"):
        return BlockContext(max(parent.zone, MAIN), parent.fence, True)
    container = parent.fence if weight == 1 else Fence(parent.fence, weight)
    if tag == "article":
        return BlockContext(ARTICLE, container, weight > PLAIN)
    return BlockContext(parent.zone, container, parent.eligible and weight > PLAIN)


class _OpenElements:
    """Stack of the currently open HTML elements and their block contexts."""

    def __init__(self, root_context: BlockContext):
        self._stack = [("", root_context)]
        self._depth: dict[str, int] = defaultdict(int)

    def close(self, tag: str) -> BlockContext:
        """Close the innermost matching element, if any, and return the resulting context."""
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._depth[self._stack.pop()[0]] -= 1
        return self._stack[-1][1]

    def open(self, tag: str, raw_attrs: str) -> BlockContext:
        """Open an element, applying any implied end tags, and return its context."""
        if tag not in _INLINE_TAGS and tag != "br":
            self.close("p")
        if tag in _OPTIONAL_END_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        context = self._stack[-1][1]
        if tag in _VOID_TAGS or raw_attrs == "/" or raw_attrs.endswith((" /", '"/')):
            return context
        if tag in _LAYOUT_TAGS or _LAYOUT_ATTRIBUTE_PATTERN.search(raw_attrs):
            context = _get_child_context(context, tag, raw_attrs)
        self._stack.append((tag, context))
        self._depth[tag] += 1
        return context


def _decode_char_refs(text: str) -> str:
    """Decode character references, first truncating numbers too long for Python to parse."""
    return (
        unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def iter_text_blocks(html: str) -> Iterator[tuple[BlockContext, str, str]]:
    """Yield each visible block's context, block-level tags since the previous block, and text.

    Tolerates unclosed, unmatched and misnested tags, and runs in time linear in the page length.
    """
    parts = _MARKUP_PATTERN.split(html)
    context = BlockContext(UNMARKED, Fence(), True)
    tags = []
    texts = [_decode_char_refs(parts[0])]
    elements = _OpenElements(context)
    for closing, tag, raw_attrs, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            next_context = (
                elements.close(tag) if closing else elements.open(tag, raw_attrs)
            )
            if tag not in _INLINE_TAGS or next_context != context:
                if (
                    context.fence.credit
                    and (block := "".join(texts))
                    and not block.isspace()
                ):
                    yield context, " ".join(tags), block
                    tags = []
                context, texts = next_context, []
                tags.append(f"<{closing}{tag}>")
        if text:
            texts.append(_decode_char_refs(text))
    if context.fence.credit and (block := "".join(texts)) and not block.isspace():
        yield context, " ".join(tags), block


def get_main_content_mask(
    contexts: list[BlockContext], unique_word_counts: list[int]
) -> list[bool]:
    """Return a mask of the main content blocks, given each block's unique word count.

    Selects the eligible context with the highest markup-weighted word count. Boilerplate containers
    enclosing it are treated as wrappers. All other boilerplate is excluded, as are lower zones.
    """
    totals: dict[BlockContext, int] = defaultdict(int)
    for context, n_words in zip(contexts, unique_word_counts):
        totals[context] += n_words

    def score_context(context: BlockContext) -> float:
        boosted_count = _MARKED_WEIGHT * totals[context] + _MARKED_BONUS
        return context.fence.credit * (
            boosted_count if context.zone else totals[context]
        )

    main_context = max(
        (context for context in totals if context.eligible),
        key=score_context,
        default=None,
    )
    ancestors = set()
    container = main_context and main_context.fence
    while container:
        ancestors.add(container)
        container = container.outer
    return [
        context.fence in ancestors and context.zone >= main_context.zone
        for context in contexts
    ]
