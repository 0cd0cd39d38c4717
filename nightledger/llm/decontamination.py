"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are normalised to *templates*: lower-cased words, with a typed placeholder for every
number, name and unit. Sliding windows over the templates are hashed and joined. Matching windows
with the same alignment form an *occurrence*, which counts only if its slot values are consistent:
each value in the item must map to one value in the document, and vice versa. The implementation
uses only the DataFrame API.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from nightledger.llm.tables import text_or_empty
from nightledger.operators.joins import broadcast_if_small

# Cardinal numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money, also matched with a plural "s".
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre pint gallon cup
    second minute hour day week month year cent dollar euro degree
""".split()
# Unit symbols, abbreviations and irregular forms.
UNIT_SYMBOLS = """
    mm cm m km inch inches foot feet ft yd mi mph kph mg g kg oz lb lbs ml l ms sec min h hr hrs
    usd eur gbp yen percent $ € £ ¥ % °
""".split()

# A token is a number with its separators, a word, a single CJK character, or a unit symbol.
_CJK_RANGE = r"\x{3040}-\x{9fff}"
_TOKEN_PATTERN = (
    rf"[0-9]+(?:[.,][0-9]+){{0,8}}|[\pL\pM&&[^{_CJK_RANGE}]]+|[{_CJK_RANGE}$€£¥%°]"
)
# Literal words are encoded as non-negative hashes, so they never collide with these placeholders.
_NUMBER, _NAME, _UNIT = -1, -2, -3
_ROW_KEYS = ["doc_id", "content"]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Tokens per window. A shorter item forms a single window.
    window: int = 8
    # Windows with fewer literal words must match verbatim. Items with fewer tokens are ignored.
    min_literals: int = 4
    # Minimum ratio of distinct slot values (on the side with fewer) to distinct value pairs.
    min_consistency: float = 0.8
    # Consistent occurrences must cover either this many of the item's tokens or this fraction.
    min_tokens: int = 13
    min_coverage: float = 0.6


def _placeholder(written: Column, word: Column) -> Column:
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
    return (
        when(word.isin(units), _UNIT)
        .when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), _NUMBER)
        .when((written != word) & (written != upper(written)), _NAME)
        .otherwise(shiftrightunsigned(xxhash64(word), 1))
    )


def _tokenise_with_templates(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``words`` and ``template`` arrays."""
    return (
        texts.withColumn(
            "written", regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", transform("written", lambda token: lower(token)))
        .withColumn("template", zip_with("written", "words", _placeholder))
        .drop("text", "written")
    )


def _window_starts(width: Column | int) -> Column:
    last_start = size("template") - width
    return explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))


def _window(array_col: str, width: int) -> list[Column]:
    return [get(array_col, col("at") + offset) for offset in range(width)]


def _verbatim_key(width: int) -> Column:
    return xxhash64(lit(width), *_window("words", width))


def _window_key(width: int, rules: MatchRules) -> Column:
    tokens = _window("template", width)
    is_specific = (
        sum((token >= 0).cast("int") for token in tokens) >= rules.min_literals
    )
    return when(is_specific, xxhash64(lit(width), *tokens)).otherwise(
        _verbatim_key(width)
    )


def _item_windows(
    benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, list[int]]:
    """Return all benchmark item windows with their join ``key``, and the distinct widths."""
    # Names cannot be detected in all-lower or all-upper text, so also index each item lower-cased.
    variants = explode(array("text", lower("text"))).alias("text")
    items = (
        _tokenise_with_templates(
            benchmark.select("item_id", xxhash64("text").alias("item"), variants)
        )
        .withColumn("width", least(size("words"), lit(rules.window)))
        .filter(col("width") >= rules.min_literals)
    )
    widths = sorted({rules.window, *items.agg(collect_set("width")).first()[0]})
    keys = (
        when(
            col("width") == width,
            array(_window_key(width, rules), _verbatim_key(width)),
        )
        for width in widths
    )
    positions = sequence(col("at"), col("at") + col("width") - 1)
    # Keep the word at each placeholder position in the window; literal positions are null.
    slots = transform(
        positions, lambda i: when(get("template", i) < 0, get("words", i))
    )
    windows = items.withColumn("at", _window_starts(col("width"))).select(
        struct("item_id", "item", size("words").alias("tokens")).alias("item"),
        col("at").alias("item_at"),
        "width",
        slots.alias("slots"),
        explode(coalesce(*keys)).alias("key"),
    )
    return broadcast_if_small(windows.distinct(), 96 + 16 * rules.window), widths


def _with_content_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("content"), "text")


def _document_windows(
    docs: DataFrame, widths: list[int], rules: MatchRules
) -> DataFrame:
    keys = [_window_key(width, rules) for width in widths]
    return (
        _tokenise_with_templates(_with_content_hash(docs))
        .withColumn("at", _window_starts(min(widths)))
        .withColumn("key", explode(array(*keys)) if len(keys) > 1 else keys[0])
        .select(
            *_ROW_KEYS,
            "at",
            "key",
            F.slice("words", col("at") + 1, rules.window).alias("values"),
        )
    )


def _distinct_values(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _match_items(docs: DataFrame, benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    windows, widths = _item_windows(benchmark, rules)
    item_pos = col("item_at")
    pairs = arrays_zip(col("slots").alias("original"), col("values").alias("found"))
    slot_pairs = F.filter(pairs, lambda slot: slot.original.isNotNull())
    occurrences = (
        _document_windows(docs, widths, rules)
        .join(windows, "key")
        .groupBy(*_ROW_KEYS, "item", (col("at") - item_pos).alias("shift"))
        .agg(
            _distinct_values(sequence(item_pos, item_pos + col("width") - 1)).alias(
                "covered"
            ),
            _distinct_values(slot_pairs).alias("fillings"),
        )
    )
    value_sets = array_distinct("fillings.original"), array_distinct("fillings.found")
    is_consistent = least(*map(size, value_sets)) >= rules.min_consistency * size(
        "fillings"
    )
    changed_slots = F.filter("fillings", lambda slot: slot.original != slot.found)
    return (
        occurrences.filter(is_consistent)
        .groupBy(*_ROW_KEYS, "item")
        .agg(
            size(_distinct_values("covered")).alias("matched_tokens"),
            sort_array(_distinct_values(changed_slots)).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item.tokens"))
        .filter(
            (col("matched_tokens") >= rules.min_tokens)
            | (col("coverage") >= rules.min_coverage)
        )
        .select(
            *_ROW_KEYS, "item.item_id", "matched_tokens", "coverage", "changed_slots"
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, item_id, matched_tokens, coverage, changed_slots`` per document-item match.

    ``benchmark`` must have ``item_id`` and ``text``. ``changed_slots`` pairs the item's original
    values with their replacements. Null and empty texts never match, on either side. Rows are keyed
    by id and text, so null and duplicate ids are safe, and duplicate rows are reported once.
    """
    return _match_items(docs, benchmark, rules).drop("content")


def _is_same_row(content_hash: Column) -> Column:
    return col("row.doc_id").eqNullSafe(col("doc_id")) & (
        content_hash == col("content")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return a contamination flag and the best :func:`find_leaks` match for each row of ``docs``.

    The columns are ``doc_id, contaminated, n_items, item_id, coverage, reparameterised``. Ties on
    coverage are broken by the lowest item id.
    """
    is_changed = (size("changed_slots") > 0).alias("changed")
    best = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", is_changed)
    )
    matches = (
        _match_items(docs, benchmark, rules).groupBy(*_ROW_KEYS).agg(count("*"), best)
    )
    matches = broadcast_if_small(matches.toDF(*_ROW_KEYS, "n_items", "best"), 96)
    return (
        _with_content_hash(docs)
        .select(struct(*_ROW_KEYS).alias("row"))
        .join(matches, _is_same_row(col("row.content")), "left")
        .select(
            "row.doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce("best.changed", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_leaks`, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _match_items(docs, benchmark, rules).select(_ROW_KEYS).distinct(), 32
    )
    rows = docs.select(struct("*").alias("row"))
    return rows.join(
        contaminated_keys, _is_same_row(xxhash64("row.text")), "left_anti"
    ).select("row.*")
