"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex finds *candidates*: private keys, passwords in URLs, assigned values and long
opaque strings. Most of those are checksums, identifiers or placeholders. A random forest trained
on labelled findings classifies them by length, character transitions, dictionary coverage, file
path and neighbouring words. The fitted trees are compiled to ``CASE`` expressions, so scoring is
plain DataFrame code that needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    contains,
    desc,
    explode,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from nightledger.llm.tables import text_or_empty
from nightledger.sources.scratch import materialize

THRESHOLD = 0.5
MASK = "<SECRET>"

_KEY_HEADER_PATTERN = "[A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9_])(?:{})".format(
    "|".join(
        [
            rf"-----BEGIN {_KEY_HEADER_PATTERN}(?s:.*?)(?:-----END {_KEY_HEADER_PATTERN}|(?=[^\w\s+/=:,\\-])|\z)",
            r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)",
            r"""(?<=[=:] ?["']?)(?![/=])[^\s"'<>,;]{6,}+""",
            r"(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}(?:==?(?![^\s,;]))?",
        ]
    )
)
_CONTEXT_CHARS = 48
_NGRAM_SIZE = 4

# Feature patterns: provider credential prefixes, keywords indicating a secret or a benign value,
# placeholder values, and paths of sample or configuration files.
_PREFIX_PATTERN = r"^(-----BEGIN|A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k[_-]|AIza|eyJ)"
_SECRET_KEYWORD_PATTERN = r"(?i)pass(w|phrase|\b)|pwd|secret|token|(api|access|private).?key|auth\b|bearer|credential"
_BENIGN_KEYWORD_PATTERN = (
    r"(?i)sha\d|md5|hash|checksum|digest|commit|etag|integrity|uuid|version|(\b|_)id\b"
)
_PLACEHOLDERS = "example sample dummy changeme placeholder your redacted xxxx".split()
_SAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?/|readme|\.md$|lock"
_CONFIG_PATH_PATTERN = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.(pem|ya?ml|ini|properties)$"
)


def build_dictionary(docs: DataFrame, max_words: int = 4000) -> list[str]:
    """Return the ``max_words`` most frequent words of 4 to 24 letters (a-z) in ``docs``."""
    words = regexp_extract_all(text_or_empty(), lit(f"[a-z]{{{_NGRAM_SIZE},}}"), 0)
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    top_words = (
        counts.filter(F.length("word") <= 24)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    return [row.word for row in top_words.collect()]


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build a struct of numeric features from a ``candidate, before, after, path`` struct."""
    value = finding["candidate"]
    before = text_or_empty(finding["before"])
    path = text_or_empty(finding["path"])
    after = text_or_empty(finding["after"])
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    words = lit(" ".join([*_PLACEHOLDERS, *dictionary]))
    ngrams = regexp_extract_all(lower(value), lit(f"(?=([a-z]{{{_NGRAM_SIZE}}}))"))
    known_ngrams = F.filter(ngrams, lambda ngram: contains(words, ngram))
    previous_word = regexp_extract(before, r"([\w-]+)\W*$", 1)
    features = {
        "length": length,
        "class_transitions": match_ratio(
            r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
        ),
        "consonant_transitions": match_ratio(
            r"(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio(r"[_./:(){}\[\]-]"),
        "dictionary_coverage": size(known_ngrams) / length,
        "known_prefix": value.rlike(_PREFIX_PATTERN),
        "placeholder": value.rlike(
            rf"(?i)^[$%{{*]|{'|'.join(_PLACEHOLDERS)}|{_SECRET_KEYWORD_PATTERN}"
        ),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "in_login": before.rlike(r"://\S*:$") & after.startswith("@"),
        "after_secret_word": previous_word.rlike(_SECRET_KEYWORD_PATTERN),
        "after_harmless_word": previous_word.rlike(_BENIGN_KEYWORD_PATTERN),
        "near_secret_word": concat_ws(" ", before, after).rlike(
            _SECRET_KEYWORD_PATTERN
        ),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


# A leaf prediction, or a split: (feature name, threshold, left subtree (<=), right subtree (>)).
Tree = float | tuple[str, float, "Tree", "Tree"]


def _parse_tree(lines: Iterator[str], feature_names: Sequence[str]) -> Tree:
    """Parse the ``toDebugString`` output of an MLlib decision tree."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return float(leaf[1])
    feature_idx, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left = _parse_tree(lines, feature_names)
    next(lines)
    return (
        feature_names[int(feature_idx)],
        float(threshold),
        left,
        _parse_tree(lines, feature_names),
    )


def _predict_tree(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return lit(tree)
    name, threshold, left, right = tree
    return when(features[name] <= threshold, _predict_tree(left, features)).otherwise(
        _predict_tree(right, features)
    )


@dataclass(frozen=True)
class SecretForest:
    """Random forest secret classifier returned by :func:`train_secret_forest`."""

    trees: Sequence[Tree]
    dictionary: Sequence[str]

    def scores(self, findings: Column) -> Column:
        """Score each finding in an array by the fraction of trees that classify it as a secret."""
        features = transform(
            findings, lambda finding: _extract_features(finding, self.dictionary)
        )
        return transform(
            features,
            lambda row: sum(_predict_tree(tree, row) for tree in self.trees)
            / len(self.trees),
        )


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    num_trees: int = 15,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train on findings with ``candidate, before, after, path`` and a ``label`` of 1 (secret) or 0.

    Reviewed output of :func:`scan_secrets` has this schema. Rows without a candidate or a label are
    ignored, and a null context or path is treated as empty. With no training rows there are no
    known false positives, so the forest classifies every candidate as a secret.
    """
    valid_findings = findings.filter(
        col("candidate").isNotNull() & col("label").isin(0, 1)
    )
    finding = struct("candidate", "before", "after", "path")
    features = valid_findings.select(
        _extract_features(finding, dictionary).alias("row"), "label"
    )
    training_data = materialize(features.select("row.*", "label"))
    if training_data.isEmpty():
        return SecretForest([1.0], dictionary)
    feature_names = training_data.columns[:-1]
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    ).fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_data
        )
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        [_parse_tree(lines, feature_names) for lines in tree_dumps], dictionary
    )


def _score_candidates(
    docs: DataFrame, forest: SecretForest, path: str | None
) -> DataFrame:
    """Return each ``row`` with its ``findings``, ``scores`` and surrounding text (``gaps``)."""
    text = col("row.text")
    pattern = lit(_CANDIDATE_PATTERN)
    file_path = col("row")[path] if path else lit(None)

    def build_finding(candidate: Column, index: Column) -> Column:
        # Include the previous candidate in the context: it may be this value's long variable name.
        before = concat_ws("", get("candidates", index - 1), get("gaps", index))
        return struct(
            candidate.alias("candidate"),
            F.right(before, lit(_CONTEXT_CHARS)).alias("before"),
            F.left(get("gaps", index + 1), lit(_CONTEXT_CHARS)).alias("after"),
            file_path.cast("string").alias("path"),
        )

    # Explode a single-element array to stop the optimiser from inlining the regex at every use.
    candidates = explode(array(regexp_extract_all(text_or_empty(text), pattern, 0)))
    gaps = explode(array(when(size("candidates") > 0, split(text, pattern))))
    return (
        docs.select(struct("*").alias("row"))
        .withColumn("candidates", candidates)
        .withColumn("gaps", gaps)
        .withColumn("findings", transform("candidates", build_finding))
        .withColumn("scores", forest.scores(col("findings")))
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per candidate secret in ``text``; ``path`` names the file path column.

    The columns are ``doc_id, start, length, candidate, before, after, path, score, is_secret``,
    where ``start`` is a zero-based character offset. Null or empty text has no candidates. Every
    row is scanned, including duplicates and rows with a null id. Other columns are ignored.
    """
    inputs = docs.select(
        "doc_id", "text", (docs[path] if path else lit(None)).alias("path")
    )
    offset_deltas = zip_with(
        "gaps", "candidates", lambda gap, candidate: F.length(gap) + F.length(candidate)
    )
    # Materialize the non-deterministic row ids before the shuffle, which executor loss can rerun.
    findings = materialize(
        _score_candidates(inputs, forest, "path")
        .withColumns({"scan": monotonically_increasing_id(), "steps": offset_deltas})
        .select(
            "row.doc_id", "scan", posexplode(arrays_zip("findings", "scores", "steps"))
        )
        .filter(col("col.findings").isNotNull())
    )
    length = F.length("col.findings.candidate").cast("long")
    score = col("col.scores")
    end = F.sum("col.steps").over(Window.partitionBy("scan").orderBy("pos"))
    return findings.select(
        "doc_id",
        (end - length).alias("start"),
        length.alias("length"),
        "col.findings.*",
        score.alias("score"),
        (score >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace every secret in ``text`` with ``MASK``, preserving all rows and columns of ``docs``.

    The rest of the text is unchanged, and null text stays null.
    """

    def mask_if_secret(candidate: Column, score: Column) -> Column:
        return when(score >= threshold, MASK).otherwise(candidate)

    values = zip_with("candidates", "scores", mask_if_secret)
    segments = zip_with("gaps", values, lambda gap, value: concat_ws("", gap, value))
    row = col("row")
    text = coalesce(array_join(segments, ""), "row.text")
    columns = (
        (text if name == "text" else row[name]).alias(name) for name in docs.columns
    )
    return _score_candidates(docs, forest, path).select(*columns)
