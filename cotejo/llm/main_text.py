"""Extract the main text of a web page using its line-block distribution (Chen, 2010).

Stripping the markup produces one line per text block, with empty lines between page sections. Text
density, the sum of line lengths over a sliding window, rises sharply where the article begins and
drops to zero where it ends. Lines are derived from tags rather than source line breaks, so minified
and indented pages produce the same text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

# Elements whose content is not markup and is never shown as part of the page's text.
_RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
# Elements that never contain the article.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select label template svg".split()
)
# Elements that group blocks into a page section.
_CONTAINER_TAGS = (
    frozenset("html body main article section div form center details".split())
    | _BOILERPLATE_TAGS
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption summary "
    "fieldset legend table caption thead tbody tfoot tr th td hr".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset("button select label template svg".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by another start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd tr th td".split())
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A name with one of these words describes a layout ("has-sidebar"), not the element itself.
_LAYOUT_WORDS = frozenset("has layout no with without".split())
# A header with one of these words in its name belongs to the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Minimum characters for a window of lines to count as prose rather than a byline.
_MIN_PROSE_CHARS = 120

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(?:(\d{8})\d*|(\d*))(?<=\d)")


class _Element(NamedTuple):
    """An open HTML element and the state inherited by its descendants."""

    tag: str
    chrome: bool = False
    in_form: bool = False
    in_link: bool = False
    article: int = 0
    part: int = 0
    # Grouping key shared by sibling containers with the same tag and class.
    series: tuple = ()
    number: int = 0
    part_depth: int = 0
    # The innermost block, such as a paragraph or the headline.
    block: str = ""


class _Line(NamedTuple):
    text: str
    linked: int
    element: _Element
    # Number of open elements shared with the previous line.
    shared_depth: int


def _tokenize_html(html: str) -> Iterator[str | re.Match]:
    """Yield text runs and tag matches, skipping comments and the content of raw text elements."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        yield html[position : match.start()]
        position = match.end()
        if tag := (match["tag"] or "").lower():
            if tag in _RAW_TEXT_TAGS and not match["end"]:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            else:
                yield match
    yield html[position:]


def _has_boilerplate_attributes(attributes: dict[str, str], in_article: bool) -> bool:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    for name in " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if in_article or words & _ARTICLE_WORDS:
            words.discard("header")
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS:
            return True
    return False


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, element_id: int
) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    # Inside an article, treat a header as content and a nested article as a user comment.
    is_boilerplate_tag = (
        tag == "article"
        if parent.article and tag in ("header", "article")
        else tag in _BOILERPLATE_TAGS
    )
    is_boilerplate = tag not in ("html", "body", "main") and (
        parent.chrome
        or is_boilerplate_tag
        or _has_boilerplate_attributes(attributes, bool(parent.article))
    )
    if tag in _CONTAINER_TAGS:
        section_id = element_id
        sibling_key = (parent.part, tag, attributes.get("class"))
    elif tag in _BLOCK_TAGS and parent.tag == "td":
        # A cell containing block elements is page layout, not tabular data, so it is a section.
        section_id = parent.number
        sibling_key = (parent.number, parent.tag, None)
    else:
        section_id = parent.part
        sibling_key = parent.series
    return _Element(
        tag,
        is_boilerplate,
        parent.in_form and tag not in ("main", "article") or tag == "form",
        parent.in_link or tag == "a" and "href" in attributes,
        parent.article or (element_id if tag == "article" else 0),
        section_id,
        sibling_key,
        element_id,
        parent.part_depth + (section_id != parent.part),
        tag if tag in _BLOCK_TAGS else parent.block,
    )


def _mark_form_as_content(stack: list[_Element]) -> None:
    """Clear ``in_form`` on open elements, as a form containing the headline wraps the page."""
    index = len(stack) - 1
    while stack[index].in_form:
        stack[index] = stack[index]._replace(in_form=False)
        index -= 1


def _to_plain_text(fragments: list[str]) -> str:
    decoded = (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1\2", s)) if "&" in s else s
        for s in fragments
    )
    return " ".join("".join(decoded).split())


def _strip_markup(html: str) -> list[_Line]:
    """Return the visible, non-boilerplate text blocks, tolerating unclosed and unmatched tags."""
    lines, fragments, link_chars, line_element = [], [], 0, None
    stack, open_counts, after_br = [_Element("")], Counter(), False
    min_depth = shared_depth = 0

    def flush_block() -> None:
        nonlocal link_chars, line_element
        if line_element and (text := _to_plain_text(fragments)):
            lines.append(_Line(text, link_chars, line_element, shared_depth))
        fragments.clear()
        link_chars, line_element = 0, None

    def close_element(tag: str) -> None:
        nonlocal min_depth
        while open_counts[tag]:
            open_counts[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                break
        min_depth = min(min_depth, len(stack))

    for index, token in enumerate(_tokenize_html(html)):
        if isinstance(token, str):
            if not (stack[-1].chrome or stack[-1].in_form):
                fragments.append(token)
                if n_chars := len(token.strip()):
                    link_chars += n_chars * stack[-1].in_link
                    after_br = False
                    if not line_element:
                        line_element, shared_depth, min_depth = (
                            stack[-1],
                            min_depth,
                            len(stack),
                        )
            continue
        tag = token["tag"].lower()
        if (
            tag in _BLOCK_TAGS
            and tag not in _INLINE_BOILERPLATE_TAGS
            or tag == "br"
            and after_br
        ):
            flush_block()
        if tag == "br":
            fragments.append(" ")
            after_br = True
        elif token["end"]:
            close_element(tag)
        elif tag not in _VOID_TAGS and not token["attributes"].endswith(
            ('"/', "'/", " /")
        ):
            if tag in _BLOCK_TAGS and tag not in _INLINE_BOILERPLATE_TAGS:
                close_element("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_element(tag)
            if tag == "h1":
                _mark_form_as_content(stack)
            if token["attributes"] != "/":
                stack.append(_open_element(stack[-1], tag, token["attributes"], index))
                open_counts[tag] += 1
    flush_block()
    return lines


def _is_same_section(previous: _Element, current: _Element) -> bool:
    """Return whether two consecutive blocks belong to the same page section."""
    if previous.article or current.article:
        return previous.article == current.article
    if previous.part == current.part:
        return True
    if previous.series != current.series:
        return False
    _, tag, class_name = previous.series
    return tag == "section" or bool(class_name) or previous.tag == current.tag == tag


def _is_mostly_links(line: _Line) -> bool:
    return 2 * line.linked > len(line.text)


def _lay_out_lines(lines: list[_Line], window: int) -> list[int | None]:
    """Return line indices, with ``window`` empty lines (None) around each page section.

    A line that is mostly links is treated as navigation and blanked, unless it is a paragraph
    continuing a section. If the page has an ``<article>``, lines outside it are also blanked,
    unless the headlines indicate that the main content is elsewhere.
    """
    reference_lines = [line for line in lines if line.element.block == "h1"] or lines
    has_article = any(
        line.element.article and not _is_mostly_links(line) for line in reference_lines
    )
    layout, previous = [], None
    for index, line in enumerate(lines):
        same_section = previous and _is_same_section(previous, line.element)
        if not same_section:
            layout += [None] * window
        is_menu = _is_mostly_links(line) and not (
            same_section and line.element.block == "p"
        )
        layout.append(
            None if is_menu or has_article and not line.element.article else index
        )
        previous = line.element
    return layout + [None] * window


class _DensityRegion(NamedTuple):
    """A run of lines with non-zero text density, and its peak density (``height``)."""

    lines: list[int]
    height: int


def _find_density_regions(lines: list[_Line], window: int) -> list[_DensityRegion]:
    layout = _lay_out_lines(lines, window)
    blank_or_headline = {
        None,
        *(n for n, line in enumerate(lines) if line.element.block == "h1"),
    }
    lengths = (
        (
            int(n is not None)
            if n in blank_or_headline
            else max(len(lines[n].text) - lines[n].linked, 1)
        )
        for n in layout
    )
    prefix_sums = [0, *accumulate(lengths)]
    densities = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    boundaries = [index for index, density in enumerate(densities) if not density]
    return [
        _DensityRegion(
            [n for n in layout[start:end] if n is not None], max(densities[start:end])
        )
        for start, end in pairwise(boundaries)
        if end > start + 1
    ]


def _select_regions_under_headline(
    lines: list[_Line], regions: list[_DensityRegion], surge: float
) -> list[_DensityRegion]:
    """Return regions from the headline to the end of its common ancestor with the first prose.

    Return an empty list if no headline is followed by prose.
    """
    min_density, headline = (
        min(_MIN_PROSE_CHARS, surge * max(region.height for region in regions)),
        None,
    )
    for index, region in enumerate(regions):
        if h1_lines := [n for n in region.lines if lines[n].element.block == "h1"]:
            first, headline = index, h1_lines[0]
        if (
            headline is not None
            and region.height >= min_density
            and region.lines[-1] > headline
        ):
            depth = min(
                line.shared_depth for line in lines[headline + 1 : region.lines[-1] + 1]
            )
            remaining = range(region.lines[-1], len(lines))
            end = next(
                (n for n in remaining if lines[n].shared_depth < depth), len(lines)
            )
            return [
                candidate for candidate in regions[first:] if candidate.lines[0] < end
            ]
    return []


def parse_main_text(html: str, window: int = 3, surge: float = 0.5) -> str:
    """Return the text from the start of the first dense region to the end of the last.

    Regions are separated by windows with no text. A region is dense if its peak density is at least
    ``surge`` times the highest peak. The threshold is relative, so very short articles are still
    found. A headline restricts the search to its enclosing element, where text is taken from the
    headline to the last prose regardless of density elsewhere. A dense region nested deeper than
    the densest one is treated as a user comment.
    """
    lines = _strip_markup(html)
    if not (regions := _find_density_regions(lines, window)):
        return ""
    headline_regions = _select_regions_under_headline(lines, regions, surge)
    regions = headline_regions or regions
    densest = max(regions, key=lambda region: region.height)
    body = lines[densest.lines[-1]].element
    min_density = (
        min(_MIN_PROSE_CHARS, surge * densest.height)
        if headline_regions
        else surge * densest.height
    )

    def is_main_content(region: _DensityRegion) -> bool:
        element = lines[region.lines[0]].element
        is_dense_content = (
            region.height >= min_density and element.part_depth <= body.part_depth
        )
        return is_dense_content or region is densest or element.part == body.part

    selected = [
        index for index, region in enumerate(regions) if is_main_content(region)
    ]
    first = 0 if headline_regions else selected[0]
    return "\n\n".join(
        lines[n].text
        for region in regions[first : selected[-1] + 1]
        for n in region.lines
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.5
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    Each page is parsed in full, in linear time and without a shuffle. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null, empty and boilerplate-only HTML produce an empty string. If sections tie on density, both
    are kept along with everything between them. Null ids, null URLs and duplicate rows pass
    through. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError("window must be positive and surge in (0, 1]")

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = (
            parse_main_text(html.as_py() or "", window, surge) for html in html_batch
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    extracted = pages.select("page_id", "url", extract("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
