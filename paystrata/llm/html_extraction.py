"""Main text extraction from web pages using the line-block distribution (Chen Xin, 2009).

Stripping the markup leaves one line per text block, and blank lines at layout boundaries. Text
density is the sum of line lengths over a sliding window. It rises sharply where the content begins
and drops to zero where it ends, and the lines in between are kept. Lines are derived from tags
rather than source line breaks, so minified pages work too. Link text is excluded from the length,
which gives menus zero density. Elements that the page marks as boilerplate are stripped with the
markup, unless the marked element turns out to wrap the main content.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, count, dropwhile, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from paystrata.llm.frames import PassthroughColumns, valid_text

# Matches a comment, a raw text element, a declaration, or a tag with its attributes.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_LAYOUT_TAGS | _HEADING_TAGS) | set(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend"
    " li menu ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)
_CLOSED_BY_SIBLING = set("a dd dt li option td th tr".split())

# Class, id or role words that indicate boilerplate, and modifiers that cancel them ("has-sidebar").
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disqus footer masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_MODIFIER_WORDS = set("category has no tag with without".split())

# A wrapper's text must exceed this multiple of the threshold, which excludes notices and login forms.
_ARTICLE_THRESHOLD_FACTOR = 5


class _ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    tag: str = ""
    zone: str = ""  # "article" or "main", if the page declares one
    article: int = 0  # sequence number of the innermost article
    frame: str = (
        ""  # "header" or "form": boilerplate, unless it turns out to wrap content
    )
    mark: int = (
        0  # sequence number of the innermost element with a boilerplate class, id or role
    )
    is_furniture: bool = (
        False  # definite boilerplate: inside a boilerplate tag or hidden element
    )
    is_link: bool = False
    is_headline: bool = False
    is_code: bool = False

    @property
    def cover(self) -> tuple[str, int]:
        """The key of the enclosing container that is suspected, but not definite, boilerplate."""
        return self.frame, self.mark


class _Line(NamedTuple):
    text: str = ""
    length: int = 0  # character count, excluding whitespace and link text
    place: _ElementContext = _ElementContext()


_Fragment = tuple[str | None, _ElementContext]


def extract_main_text(
    pages_df: DataFrame, *, window: int = 3, threshold: int = 80
) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Text density is the total length of ``window`` lines. A window counts as prose
    if its density reaches both ``threshold`` and a quarter of the page's peak, or is the peak itself.
    The result spans the first prose run, with its headline, to the last, including links in between.

    If the page declares an ``article`` or ``main`` element, the rest of the page is ignored. In an
    article, all text counts as prose. In ``main``, headlines and windows that reach ``threshold``
    do, or all text if no window reaches it. If an article has both a headline and prose, articles
    without a headline are dropped as teasers or comments.

    Null, empty and boilerplate-only pages produce an empty string, and malformed markup is parsed on
    a best-effort basis. Pages are processed independently, including duplicates. Empty input
    produces no rows.
    """
    if window < 2:
        raise ValueError("the window must span at least two lines")

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = (
            main_text(source.as_py() or "", window, threshold) for source in sources
        )
        return pa.array(texts, pa.string(), size=len(sources))

    passthrough = PassthroughColumns(pages_df, text=extract(valid_text("html")))
    return passthrough.restore(passthrough.rows, "text")


def main_text(source: str, window: int = 3, threshold: int = 80) -> str:
    """Extract the main text from a single HTML page."""
    fragments = list(_iter_fragments(source))
    lines = list(
        _iter_lines(
            _filter_content_fragments(
                fragments, _find_content_wrapper(fragments, threshold)
            )
        )
    )
    if main_articles := _find_main_articles(lines, threshold):
        lines = [
            line if line.place.article in main_articles else _Line() for line in lines
        ]
    if zone := _find_declared_content_zone(lines):
        lines = [line if line.place.zone == zone else _Line() for line in lines]
    prefix_sums = [0, *accumulate(line.length for line in lines)]
    densities = [
        prefix_sums[min(i + window, len(lines))] - prefix_sums[i]
        for i in range(len(lines))
    ]
    min_density = _prose_threshold(zone, max(densities, default=0), threshold)
    is_prose = [
        density >= min_density or (zone and line.place.is_headline)
        for density, line in zip(densities, lines)
    ]

    runs = [
        list(run)
        for has_text, run in groupby(range(len(lines)), lambda i: densities[i] > 0)
        if has_text
    ]
    prose_run_indices = [
        run_index for run_index, run in enumerate(runs) if any(is_prose[i] for i in run)
    ]
    if not prose_run_indices:
        return ""
    first = prose_run_indices[0]
    last = prose_run_indices[-1]
    spans = [range(runs[first][0], runs[last][-1] + 1)]
    if first and any(lines[i].place.is_headline for i in runs[first - 1]):
        spans = [runs[first - 1], *spans]
    trimmed_spans = (dropwhile(lambda i: not lines[i].length, span) for span in spans)
    return "\n\n".join(
        lines[i].text for span in trimmed_spans for i in span if lines[i].text
    )


def _prose_threshold(zone: str, peak_density: int, threshold: int) -> float:
    """Return the minimum prose density. In a declared zone it does not scale with the peak."""
    if not zone:
        return min(peak_density, max(threshold, peak_density / 4))
    return threshold if zone == "main" and peak_density >= threshold else 1


def _find_content_wrapper(
    fragments: list[_Fragment], threshold: int
) -> tuple[str, int] | None:
    """Find the suspected boilerplate container that actually wraps the main content, if any.

    It must have a headline while the unflagged text has none, and more prose than that text.
    """
    headline_containers = {
        context.cover
        for text, context in fragments
        if context.is_headline and _non_whitespace_length(text)
    }
    if not headline_containers or _ElementContext().cover in headline_containers:
        return None
    lengths = Counter()
    for text, context in fragments:
        lengths[context.cover] += 0 if context.is_link else _non_whitespace_length(text)
    max_length, container = max(
        (lengths[container], container) for container in headline_containers
    )
    return (
        container
        if max_length
        > max(lengths[_ElementContext().cover], _ARTICLE_THRESHOLD_FACTOR * threshold)
        else None
    )


def _filter_content_fragments(
    fragments: list[_Fragment], wrapper: tuple[str, int] | None
) -> Iterator[_Fragment]:
    """Yield block boundaries, and text that is unflagged or directly inside the content wrapper."""
    content_containers = (_ElementContext().cover, wrapper)
    for text, context in fragments:
        is_content = context.cover in content_containers
        if text is None:
            # Boilerplate in the middle of prose ends a block, but is not a layout boundary.
            yield None, (
                _ElementContext()
                if context.is_furniture or (context.mark and not is_content)
                else context
            )
        elif is_content:
            yield text, context


def _find_main_articles(lines: list[_Line], threshold: int) -> set[int]:
    """Return the articles with a headline, provided at least one has enough body text.

    Its length must reach both ``threshold`` and a quarter of the longest article's.
    """
    headline_articles = {
        line.place.article for line in lines if line.place.is_headline
    } - {0}
    lengths = Counter()
    for line in lines:
        if line.place.article and not line.place.is_headline:
            lengths[line.place.article] += line.length
    min_length = max(threshold, max(lengths.values(), default=0) / 4)
    return (
        headline_articles
        if any(lengths[article] >= min_length for article in headline_articles)
        else set()
    )


def _find_declared_content_zone(lines: list[_Line]) -> str:
    """Return the page's declared content tag, or "" if there is none or it holds only teasers."""
    total_length = sum(line.length for line in lines)
    for zone in ("article", "main"):
        zone_lines = [line for line in lines if line.place.zone == zone]
        is_large = 4 * sum(line.length for line in zone_lines) > total_length
        if is_large or any(line.place.is_headline for line in zone_lines):
            return zone
    return ""


def _iter_lines(fragments: Iterator[_Fragment]) -> Iterator[_Line]:
    """Yield one line per text block.

    Between blocks, emit one blank line per layout tag and a single one for all other tags.
    """
    for is_text, run in groupby(fragments, lambda fragment: fragment[0] is not None):
        if not is_text:
            tags = [context.tag for _, context in run]
            n_layout_tags = sum(tag in _LAYOUT_TAGS for tag in tags)
            yield from [_Line()] * (n_layout_tags + (n_layout_tags < len(tags)))
            continue
        parts = list(run)
        if text := " ".join("".join(part for part, _ in parts).split()):
            prose = "".join(
                part
                for part, context in parts
                if context.is_headline or not context.is_link
            )
            yield _Line(text, _non_whitespace_length(prose), parts[0][1])


def _non_whitespace_length(text: str | None) -> int:
    return len("".join(text.split())) if text else 0


def _iter_fragments(source: str) -> Iterator[_Fragment]:
    """Yield decoded text outside definite boilerplate, and None at block boundaries, with context."""
    stack = [_ElementContext()]
    open_counts = Counter()
    element_ids = count(1)
    after_line_break = False

    def close_element(tag: str) -> _ElementContext:
        while True:
            context = stack.pop()
            open_counts[context.tag] -= 1
            if context.tag == tag:
                return context

    tokens = _MARKUP.split(source) + [None] * 4
    for text, closing_slash, tag, raw_attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and not stack[-1].is_furniture:
            yield html.unescape(_OVERLONG_REFERENCE.sub("�", text)), stack[-1]
            after_line_break &= text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            yield None if after_line_break else " ", stack[-1]._replace(tag=tag)
            after_line_break = True
            continue
        if closing_slash:
            context = (
                close_element(tag) if open_counts[tag] else stack[-1]._replace(tag=tag)
            )
        else:
            if tag in _BLOCK_TAGS and open_counts["p"]:
                close_element("p")
            if tag in _CLOSED_BY_SIBLING and stack[-1].tag == tag:
                close_element(tag)
            context = _enter_element(stack[-1], tag, raw_attributes, next(element_ids))
            if tag not in _VOID_TAGS and not f" {raw_attributes}".endswith(
                (" /", '"/', "'/")
            ):
                stack.append(context)
                open_counts[tag] += 1
        if tag in _BLOCK_TAGS:
            yield None, context


def _enter_element(
    parent: _ElementContext, tag: str, raw_attributes: str, element_id: int
) -> _ElementContext:
    zone, container_tag = parent.zone, parent.frame
    if tag in ("article", "main"):
        zone = "article" if zone == "article" else tag
        container_tag = ""
    elif tag in ("header", "form"):
        container_tag = tag
    elif tag == "h1" and zone and container_tag == "header":
        container_tag = ""

    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    # Inside code, a class such as "comment" is only for syntax highlighting.
    boilerplate_id = (
        element_id
        if attributes and not parent.is_code and _has_boilerplate_name(tag, attributes)
        else parent.mark
    )
    is_page_root = tag in ("html", "body", "main")
    return _ElementContext(
        tag=tag,
        zone=zone,
        article=element_id if tag == "article" else parent.article,
        frame=container_tag,
        mark=0 if is_page_root else boilerplate_id,
        is_furniture=not is_page_root
        and (parent.is_furniture or tag in _BOILERPLATE_TAGS or is_hidden),
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_headline=parent.is_headline or tag == "h1",
        is_code=parent.is_code or tag in ("code", "pre"),
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore heading ids, which are slugs of the heading text, such as "related-work".
    attribute_names = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    for token in " ".join(attributes.get(name, "") for name in attribute_names).split():
        words = {word.lower() for word in _NAME_PART.findall(token)}
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return False
