"""Extract article text by inferring each host's page template from token equivalence classes.

See Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003).

1. A token's *occurrence vector* holds its count on each page of its host. Frequent tokens with
   the same vector were generated together and form an *equivalence class*.
2. A class is *valid* if its tokens are consistently ordered and its occurrences nest within those
   of the larger classes without crossing them. The valid classes make up the host's *template*.
3. Content not covered by the template belongs to *slots*. The slot with the most non-link text,
   across the host and on the page, is the article. Its blocks are returned, excluding template
   text and elements marked up as boilerplate (menus, adverts, comments, etc.).

Vectors are compared by a sum of per-page hashes, so a host's pages never need to be shuffled to
one partition. If a host has no template, each of its pages is scored independently.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from nightledger.llm.batches import Batches, rebatch_by_text_size
from nightledger.llm.html_tokens import PARAGRAPH_TAGS, Element, Page
from nightledger.llm.tables import text_or_empty
from nightledger.operators.joins import broadcast_if_small, splittable_join
from nightledger.sources.scratch import materialize

# Maximum fraction of its pages on which a valid class may violate ordering or nesting.
_MAX_VIOLATION_RATE = 0.1
# Weight applied to text in a repeated group of elements, such as a list of comments.
_RECORD_WEIGHT = 0.1


class _TokenInfo(NamedTuple):
    """Metadata for one token in a host's template."""

    group: int
    pages: int
    repeats: bool
    slot_weight: float


_Template = Mapping[int, _TokenInfo]


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[Page, _Template]]:
    templates: dict[str | None, _Template] = {}
    for host, html, tokens in zip(
        batch["host"].to_pylist(), batch["text"], batch["template"]
    ):
        if host not in templates:
            templates[host] = {
                row.pop("token"): _TokenInfo(**row) for row in tokens.as_py() or ()
            }
        yield Page(html.as_py()), templates[host]


def _equivalence_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return ``host, token, group, pages, repeats`` for tokens in frequent classes with markup."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            tokens = []
            frequencies = []
            is_markup = []
            rows_per_page = []
            for page in map(Page, batch["text"].to_pylist()):
                counts, text_roles = Counter(page.tokens), {
                    block.role for block in page.blocks
                }
                tokens += counts
                frequencies += counts.values()
                is_markup += (token not in text_roles for token in counts)
                rows_per_page.append(len(counts))
            rows = batch.select(["host", "page"]).take(
                np.repeat(range(len(batch)), rows_per_page)
            )
            names = [*rows.column_names, "token", "times", "is_markup"]
            yield pa.record_batch(
                [*rows.columns, tokens, frequencies, is_markup], names
            )

    pages_with_host = pages.filter(col("host").isNotNull())
    vectors = (
        pages_with_host.select("host", xxhash64("page_id", "url").alias("page"), "text")
        .mapInArrow(
            count_tokens,
            "host long, page long, token long, times long, is_markup boolean",
        )
        .groupBy("host", "token", "is_markup")
        .agg(
            F.sum(F.hash("page", "times")).alias("group"),
            count("*").alias("pages"),
            (F.sum("times") > 1.5 * count("*")).alias("repeats"),
        )
        .filter(col("pages") >= min_pages)
    )
    host_page_counts = pages_with_host.groupBy("host").agg(
        count("*").alias("host_pages")
    )
    return (
        splittable_join(vectors, host_page_counts, ["host"])
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host", "group", "pages", "repeats")
        .agg(
            collect_list("token").alias("tokens"),
            bool_or("is_markup").alias("has_markup"),
        )
        .filter("has_markup")
        .select("host", explode("tokens").alias("token"), "group", "pages", "repeats")
    )


def _find_violations(page: Page, template: _Template) -> dict[int, bool]:
    """Flag each class on the page that is out of order or crosses a more frequent class."""
    positions_by_class = defaultdict(list)
    for pos, token in enumerate(page.tokens):
        if info := template.get(token):
            positions_by_class[info.pages, info.group].append(pos)

    # gap_ids maps each position to its enclosing gap between tokens of already accepted classes.
    gap_ids = [0] * len(page.tokens)
    gap_count = 0
    violations = {}
    for (_, group), positions in sorted(
        positions_by_class.items(), key=lambda kv: (kv[1][0], -kv[0][0])
    ):
        tokens = [page.tokens[pos] for pos in positions]
        size = len(set(tokens))
        occurrences = [positions[i : i + size] for i in range(0, len(positions), size)]
        is_ordered = tokens == tokens[:size] * len(occurrences)
        is_nested = all(
            len({gap_ids[pos] for pos in occurrence}) == 1 for occurrence in occurrences
        )
        violations[group] = not (is_ordered and is_nested)
        if is_ordered and is_nested:
            for occurrence in occurrences:
                for start, end in zip(occurrence, occurrence[1:]):
                    gap_count += 1
                    gap_ids[start:end] = [gap_count] * (end - start)
    return violations


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Suspected boilerplate is kept if it holds most of the page's non-link text and is, or
    contains, an ``h1`` or ``main`` element.
    """
    offsets = np.cumsum([0, *(block.plain_chars for block in page.blocks)]).tolist()
    main_ancestors = set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors.update([element, element.parent])
    excluded = set()
    for element in page.elements:
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        is_main = has_most_text and element in main_ancestors
        if (
            element.parent in excluded
            or element.is_furniture
            or element.is_suspect
            and not is_main
        ):
            excluded.add(element)
    return excluded


def _slot_weights(
    page: Page, template: _Template, excluded: set[Element]
) -> tuple[Counter[Element], Counter[Element]]:
    """Return the weighted length of each container's own non-link text, as (slot, template)."""
    roles = {element.role for element in page.elements}
    tag_counts = Counter(template[role].group for role in roles if role in template)
    attribution: dict[Element | None, tuple[Element, float]] = {
        None: (page.elements[0], 1.0)
    }
    for element in page.elements:
        info, (container, weight) = (
            template.get(element.role),
            attribution[element.parent],
        )
        if info and info.repeats:
            attribution[element] = container, (
                _RECORD_WEIGHT if tag_counts[info.group] > 2 else weight
            )
        else:
            attribution[element] = (
                container if element.tag in PARAGRAPH_TAGS else element
            ), weight
    variable, fixed = Counter(), Counter()
    for block in page.blocks:
        if block.element not in excluded:
            container, weight = attribution[block.element]
            (fixed if block.role in template else variable)[container] += (
                weight * block.plain_chars
            )
    return variable, fixed


def _find_enclosing_article(
    slot: Element, page: Page, excluded: set[Element]
) -> list[Element]:
    """Return the enclosing ``article`` (or else the slot) and any headline just before it."""
    element = slot
    while element and element.tag != "article":
        element = element.parent
    region = element or slot
    headlines = [
        element
        for element in page.elements
        if element.tag == "h1"
        and element not in excluded
        and element.first < region.end
    ]
    if headlines and region.first - 3 <= headlines[-1].end <= region.first:
        return [headlines[-1], region]
    return [region]


def _extract_page_text(page: Page, template: _Template) -> str:
    excluded = _find_boilerplate(page)
    variable, fixed = _slot_weights(page, template, excluded)
    # With no variable text, the pages are duplicates of one article, so ignore the template.
    if not any(variable.values()):
        variable, template = fixed, {}
    if not variable:
        return ""

    def score_slot(slot: Element) -> float:
        info = template.get(slot.role)
        return variable[slot] * (info.slot_weight if info else variable[slot]) ** 2

    return "\n".join(
        block.text
        for part in _find_enclosing_article(
            max(variable, key=score_slot), page, excluded
        )
        for block in page.blocks[part.first : part.end]
        if block.element not in excluded
        if block.role not in template or block.element.tag == "h1"
    )


def _with_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    tokens = collect_list(struct("token", *_TokenInfo._fields)).alias("template")
    templates = classes.groupBy("host").agg(tokens)
    return pages.join(
        broadcast_if_small(templates, 56 * F.size("template")), "host", "left"
    )


def _filter_valid_classes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the valid ``classes`` and add each container's mean weight per page."""

    def compute_template_stats(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            # Holds both violation counts keyed by (host, class) and weights keyed by (host, token).
            totals: Counter[tuple[int, int]] = Counter()
            for host, (page, template) in zip(
                batch["host"].to_pylist(), _parse_pages(batch)
            ):
                for group, violated in _find_violations(page, template).items():
                    totals[host, group] += violated
                for slot, weight in _slot_weights(
                    page, template, _find_boilerplate(page)
                )[0].items():
                    if slot.role in template:
                        totals[host, slot.role] += round(weight)
            rows = np.array([(*key, total) for key, total in totals.items()], np.int64)
            yield pa.record_batch(list(rows.reshape(-1, 3).T), ["host", "key", "total"])

    pages_with_templates = _with_templates(
        pages, classes.withColumn("slot_weight", lit(0.0))
    )
    totals = materialize(
        pages_with_templates.filter(col("template").isNotNull())
        .select("host", "text", "template")
        .mapInArrow(compute_template_stats, "host long, key long, total long")
        .groupBy("host", "key")
        .sum("total")
    )
    return (
        classes.join(totals.toDF("host", "group", "violations"), ["host", "group"])
        .filter(col("violations") <= _MAX_VIOLATION_RATE * col("pages"))
        .join(totals.toDF("host", "token", "weight"), ["host", "token"], "left")
        .withColumn("slot_weight", coalesce("weight", lit(0)) / col("pages"))
    )


def _host_hash(url: Column) -> Column:
    host = lower(
        regexp_extract(url, r"^(?:[\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    return when(host != "", xxhash64(host))


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Extract the article from each row's ``html`` as ``page_id, url, text``, one block per line.

    To be part of the template, a class must appear on at least ``min_pages`` pages and
    ``min_share`` of its host's pages. This caps the template size at the token count of
    ``1 / min_share`` average pages.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    ``html``, or a page without an article, yields an empty string. A page without a URL has no
    host. Each input row, including duplicates, yields one output row. Other columns are ignored.
    """
    pages = pages.select(
        "page_id",
        "url",
        _host_hash(col("url")).alias("host"),
        text_or_empty("html").alias("text"),
    )
    classes = materialize(_equivalence_classes(pages, min_pages, min_share))

    def extract_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            texts = pa.array(
                [_extract_page_text(*page) for page in _parse_pages(batch)], pa.string()
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    schema = pages.select("page_id", "url", "text").schema
    return _with_templates(pages, _filter_valid_classes(pages, classes)).mapInArrow(
        extract_batches, schema
    )
