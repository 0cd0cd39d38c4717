"""I-Match fingerprints with randomised lexicons, using only the DataFrame API.

See Chowdhury et al., "Collection statistics for fast duplicate document detection" (2002) and
Kołcz et al., "Improved robustness of signature-based near-replica detection via lexicon
randomization" (2004).

Very common and very rare terms do little to identify a document, so the *lexicon* contains only
mid-frequency terms. A document's signature is a hash of its sorted, distinct lexicon terms. Since
a single changed term changes that hash, the lexicon is also randomly partitioned into subsets, each
with its own signature. Subset sizes decrease geometrically, so a document of any length shares
only a term or two with some of them, and those signatures are likely to be unaffected by an edit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    lit,
    ln,
    log,
    lower,
    lpad,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nightledger.llm.tables import text_or_empty
from nightledger.operators.joins import broadcast_if_small

# Keep terms with a document frequency between about 1 in 8,000 and 1 in 5.
IDF_BAND = (1.6, 9.0)

# Size of each subset relative to the previous one.
_SUBSET_RATIO = 0.88
_TAG_LENGTH = 2


def _terms() -> Column:
    return array_distinct(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"))


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return ``term, idf`` for terms whose ``ln(rows / rows with the term)`` is in ``idf_band``.

    Terms are lower-cased runs of letters and digits. Duplicate and empty rows are counted.
    """
    return (
        docs.select(explode(_terms()).alias("term"))
        .groupBy("term")
        .agg(ln(docs.count() / count("*")).alias("idf"))
        .filter(col("idf").between(*idf_band) & (col("term") != ""))
    )


def _subset_index(code: Column) -> Column:
    return floor(log(_SUBSET_RATIO, (code.cast("double") + 2**31 + 1) / 2**32))


def _to_hex(number: Column, digits: int) -> Column:
    return F.right(lpad(F.hex(number), 16, "0"), lit(digits))


def _subset_signature(first: Column, following: Column) -> Column:
    hashes = F.slice("codes", first + 1, coalesce(following, size("codes")) - first)
    return concat(
        _to_hex(get("subsets", first), _TAG_LENGTH), _to_hex(xxhash64(hashes), 8)
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each document.

    A fingerprint is a space-separated list of signatures: one for the full lexicon, then one per
    subset the text has terms in, prefixed with the subset index. Text without lexicon terms falls
    back to its content hash, and null text is treated as empty. Rows are deduplicated by keys and
    text; null keys are kept. Other columns are ignored. Input that is already partitioned by some
    of the ``keys`` is not shuffled again.
    """
    term_hashes = lexicon.select("term", F.hash("term", lit(seed)).alias("code"))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    doc_terms = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        xxhash64(text_or_empty()).alias("content"),
        _terms().alias("terms"),
    ).select(*key_aliases, "content", posexplode_outer("terms").alias("place", "term"))
    # Subsets are hash ranges, so each is a contiguous slice of a document's sorted term hashes.
    subset_starts = transform(
        "subsets", lambda subset, i: when(~subset.eqNullSafe(get("subsets", i - 1)), i)
    )
    doc_subsets = (
        doc_terms.join(
            broadcast_if_small(term_hashes, octet_length("term") + 32), "term", "left"
        )
        .filter(col("code").isNotNull() | (col("place") == 0))
        .groupBy(*key_aliases, "content")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .withColumn("subsets", transform("codes", _subset_index))
        .withColumn("firsts", array_compact(subset_starts))
    )
    full_hash = when(size("codes") > 0, xxhash64("codes")).otherwise(col("content"))
    subset_signatures = zip_with(
        "firsts", F.slice("firsts", 2, size("firsts")), _subset_signature
    )
    fingerprint = concat_ws(
        " ", concat(lit("*" * _TAG_LENGTH), _to_hex(full_hash, 16)), subset_signatures
    )
    return doc_subsets.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of lexicons present in either fingerprint whose signatures match."""
    left_sigs = split(left, " ")
    right_sigs = split(right, " ")
    tags = transform(
        concat(left_sigs, right_sigs), lambda sig: F.left(sig, lit(_TAG_LENGTH))
    )
    return size(array_intersect(left_sigs, right_sigs)) / size(array_distinct(tags))
