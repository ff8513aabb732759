"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

An article's paragraphs share a tag path from the root, and that path has a lot of text and
punctuation in few nodes. Menus have many short nodes, and comments have many containers. Text
length and punctuation counts are therefore aggregated per path, converted to per-block and
per-container ratios, and combined into one score. Smoothing propagates that score to nearby paths,
such as headings and lists between paragraphs, and a threshold then selects the content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, coalesce, length, lit, size

from cartomill.llm.markup import HEADINGS, Block, Element, Page
from cartomill.session import ship_package

# Tags, and words in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar "
    "banner masthead topbar colophon contentinfo copyright footer "
    "aside complementary recommended related share sharing sidebar social trending widget "
    "consent cookie cookies disclaimer gdpr modal newsletter notice popup signup subscribe "
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored "
    "comment commentlist comments discussion replies reply respond".split()
)

# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++(?![a-z]))(?![0-9]++[a-z])"
)

# Boilerplate that is never treated as an article wrapper, even if the page has little other text.
_NON_WRAPPER_PATTERN = re.compile(
    "^(?:aside|dialog|footer|nav)|banner|head", re.IGNORECASE
)

# Elements used only for page layout. All other block elements structure the text itself.
_LAYOUT_TAGS = frozenset("article body center div html main".split())
_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؛؟।]")


class Zone(IntEnum):
    """A page region inferred from markup. Elements inherit the highest zone of their ancestors."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    ARTICLE_HEADER = 3
    FURNITURE = 4


@dataclass(frozen=True)
class ExtractionRule:
    """Scoring parameters for main text extraction.

    A path is content if its smoothed score is at least ``threshold`` times the page's top score.
    Smoothing multiplies a score by ``decay`` for each layout element between two paths. Scores are
    boosted inside ``<main>``, inside ``<article>``, and right after the headline.
    """

    threshold: float = 0.5
    decay: float = 0.3
    main_factor: float = 3.0
    article_factor: float = 8.0
    headline_factor: float = 3.0
    max_link_share: float = 0.6


def main_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def extract_main_text(
    pages: DataFrame, rule: ExtractionRule = ExtractionRule()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``n_blocks`` for each row.

    Blocks appear one per line in document order, with character references decoded and whitespace
    collapsed. Each page is processed using only its own ``html``, so no shuffle is needed.

    There is no limit on page length or nesting depth. Null, empty and boilerplate-only pages yield
    an empty string, and tied paths are all kept. Duplicate rows and null ids get no special
    handling. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("array<string>")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (raw_html.as_py().decode(errors="replace") for raw_html in html_batch)
        return pa.array(
            [extract_content_blocks(html, rule) for html in decoded],
            pa.list_(pa.string()),
        )

    blocks = extract(coalesce("html", lit("")).cast("binary"))
    text = array_join("blocks", "\n")
    return pages.select("page_id", "url", blocks.alias("blocks")).select(
        "page_id",
        "url",
        text.alias("text"),
        length(text).cast("long").alias("n_chars"),
        size("blocks").cast("long").alias("n_blocks"),
    )


def extract_content_blocks(
    html: str, rule: ExtractionRule = ExtractionRule()
) -> list[str]:
    """Return the text of each content block in a page."""
    page = Page(html)
    paths = _build_tag_paths(page)
    for block in page.blocks:
        paths[block.element].add(block)
    blocks = _remove_boilerplate(page.blocks, paths, rule)
    if not blocks:
        return []

    scores = {
        paths[block.element]: paths[block.element].fused(rule) for block in blocks
    }
    h1_index = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), len(blocks)
    )
    # The article's lead is the first block after the headline that scores high enough to be prose.
    min_lead_score = max(scores.values()) / rule.headline_factor**2
    paths_after_h1 = (paths[block.element] for block in blocks[h1_index + 1 :])
    if lead_path := next(
        (path for path in paths_after_h1 if scores[path] >= min_lead_score), None
    ):
        scores[lead_path] *= rule.headline_factor

    min_score = rule.threshold * max(scores.values())
    smoothed = _smooth_scores(list(dict.fromkeys(paths.values())), scores, rule)
    selected = [
        i
        for i, block in enumerate(blocks)
        if smoothed[paths[block.element]] >= min_score
    ]

    def is_content(index: int, block: Block) -> bool:
        # Relax the threshold for headlines and embedded code or tables, which often have wrappers.
        is_headline = block.element.tag == "h1" and index < selected[0]
        is_embedded = selected[0] < index < selected[-1] and block.element.tag not in (
            "div",
            "p",
        )
        threshold_factor = rule.decay**2 if is_headline or is_embedded else 1
        return smoothed[paths[block.element]] >= min_score * threshold_factor

    return [
        block.text for index, block in enumerate(blocks) if is_content(index, block)
    ]


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path from the root, with aggregate statistics for the blocks at that path."""

    tag: str
    zone: Zone
    parent: TagPath | None
    n_blocks: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_marks: int = 0
    containers: set = field(default_factory=set)

    def add(self, block: Block) -> None:
        """Add a block to this path's statistics."""
        self.n_blocks += 1
        self.n_chars += len(block.text)
        self.link_chars += block.link_chars
        self.n_marks += len(_PUNCTUATION.findall(block.text))
        self.containers.add(block.element.parent)

    def fused(self, rule: ExtractionRule) -> float:
        """Return the weighted geometric mean of the text and punctuation ratios, boosted by zone.

        Per-container ratios have twice the weight of per-block ratios.
        """
        score = {Zone.MAIN: rule.main_factor, Zone.ARTICLE: rule.article_factor}.get(
            self.zone, 1.0
        )
        for total in (1 + self.n_chars - self.link_chars, 1 + self.n_marks):
            score *= (total / self.n_blocks) ** (1 / 6) * (
                total / len(self.containers)
            ) ** (1 / 3)
        return score


def _build_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map each element to its tag path. A step is a tag and its name without numeric suffixes."""
    n_chars = Counter()
    n_blocks = Counter()
    has_landmark = defaultdict(bool)
    for block in page.blocks:
        n_chars[block.element] += len(block.text) - block.link_chars
        n_blocks[block.element] += 1
    root, *elements = page.elements
    for element in reversed(elements):
        n_chars[element.parent] += n_chars[element]
        n_blocks[element.parent] += n_blocks[element]
        has_landmark[element.parent] |= has_landmark[element] or element.tag in (
            "h1",
            "main",
        )

    paths = {root: TagPath(root.tag, Zone.UNMARKED, None)}
    paths_by_key = {}
    for element in elements:
        parent = paths[element.parent]
        name, zone = _parse_path_step(element.tag, element.name, parent.zone)
        # A form or "sidebar-left" element around the whole article is a wrapper, not boilerplate.
        wraps_article = has_landmark[element] and 2 * n_chars[element] > n_chars[root]
        if (
            zone == Zone.FURNITURE
            and wraps_article
            and not _NON_WRAPPER_PATTERN.search(element.tag + name)
        ):
            zone = parent.zone
        # Unnamed layout columns can only be distinguished by position.
        is_column = not name and element.tag in ("div", "td") and n_blocks[element] > 1
        path_key = (parent, element.tag, zone, element if is_column else name)
        if path_key not in paths_by_key:
            paths_by_key[path_key] = TagPath(element.tag, zone, parent)
        paths[element] = paths_by_key[path_key]
    return paths


@lru_cache(maxsize=1 << 12)
def _parse_path_step(tag: str, name: str, outer: Zone) -> tuple[str, Zone]:
    """Return an element's normalized name and its zone, given the parent zone ``outer``."""
    words = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", name))
    }
    if tag == "body":
        zone = Zone.UNMARKED
    elif tag in _BOILERPLATE_TAGS or (
        words & _BOILERPLATE_WORDS and tag not in HEADINGS
    ):
        zone = Zone.FURNITURE
    elif tag == "header" or ("header" in words and tag in _LAYOUT_TAGS):
        is_article_header = outer > Zone.UNMARKED or words & {
            "article",
            "entry",
            "post",
            "story",
        }
        zone = Zone.ARTICLE_HEADER if is_article_header else Zone.FURNITURE
    elif tag == "article" or {"article", "body"} <= words:
        zone = Zone.ARTICLE
    else:
        zone = Zone.MAIN if tag == "main" or "main" in words else Zone.UNMARKED
    return re.sub(r"[-_][0-9]+\b", "", name), max(zone, outer)


def _remove_boilerplate(
    blocks: list[Block], paths: dict[Element, TagPath], rule: ExtractionRule
) -> list[Block]:
    """Filter out blocks marked as boilerplate, and link lists along with their headings."""
    candidates = []
    for prev, block in zip([None, *blocks], blocks, strict=False):
        path = paths[block.element]
        link_density = min(
            block.link_chars / len(block.text), path.link_chars / path.n_chars
        )
        if link_density > rule.max_link_share and not (
            path.tag in HEADINGS and path.zone
        ):
            has_heading = (
                candidates
                and candidates[-1] is prev
                and prev.element.tag in HEADINGS - {"h1"}
            )
            if has_heading and path.zone != Zone.FURNITURE:
                candidates.pop()
        elif path.zone < (
            Zone.FURNITURE if path.tag in HEADINGS else Zone.ARTICLE_HEADER
        ):
            candidates.append(block)
    return candidates


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float], rule: ExtractionRule
) -> dict[TagPath, float]:
    """Assign each path the maximum score of any path, decayed per layout element between them.

    The paths form a tree, listed parents first, so a bottom-up and a top-down pass cover all pairs.
    """

    def get_decay(path: TagPath, upwards: bool) -> float:
        if path.parent.zone >= Zone.ARTICLE:
            return 1.0
        # A cell containing a whole text is a layout column, and repeated leaf divs are paragraphs.
        is_layout = path.tag in _LAYOUT_TAGS or (
            upwards and path.tag in ("section", "td")
        )
        is_paragraph = (
            upwards and path.tag == "div" and path not in parents and path.n_blocks > 1
        )
        return rule.decay if is_layout and not is_paragraph else 1.0

    parents = {path.parent for path in paths}
    smoothed = defaultdict(float, scores)
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * get_decay(path, True)
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * get_decay(path, False)
        )
    return smoothed
