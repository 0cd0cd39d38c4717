"""Synthetic labelled findings for training the secret scanner until reviewed ones are available.

Random values in real credential formats, and benign look-alikes, are placed in their typical
contexts and surrounded by words from the corpus. None of them is a live credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    initcap,
    lit,
    pmod,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from nightledger.sources.tables import create_literal_df

# Text that directly precedes a credential, a benign value, or a value in prose.
_SECRET_CONTEXTS = (
    "password=",
    "PASSWORD: ",
    'passwd = "',
    "db_pwd='",
    'token = "',
    "auth_token: ",
    "API_KEY=",
    '"apiKey": "',
    "client_secret=",
    "secret_access_key = ",
    "Authorization: Bearer ",
)
_BENIGN_CONTEXTS = (
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    "request_id=",
    "version: ",
    "name = ",
)
_PROSE_CONTEXTS = ("", "Note: ", "Reset your password at ")
_URL_LOGIN_CONTEXTS = ("postgres://app:", "https://deploy:")
_PATHS = (
    "config/app.yaml",
    ".env",
    "src/client.py",
    "tests/test_api.py",
    "README.md",
    "crawl",
    "",
)
_COMMON_WORDS = (
    "account",
    "general",
    "information",
    "number",
    "service",
    "string",
    "value",
)
_PRIVATE_KEY_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
_UUID_GROUPS_PATTERN = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"

# (label, value kinds, contexts): the label applies to every combination of kind and context.
_CASES = (
    (
        1,
        ("cloud_key", "forge_token", "chat_token", "payment_key", "web_token"),
        _SECRET_CONTEXTS[3:7],
    ),
    (
        1,
        ("cloud_key", "forge_token", "chat_token", "payment_key", "web_token"),
        _PROSE_CONTEXTS,
    ),
    (1, ("private_key",), _PROSE_CONTEXTS + _SECRET_CONTEXTS[-3:]),
    (
        1,
        ("hex", "letters_and_digits", "base64", "passphrase"),
        _SECRET_CONTEXTS + _URL_LOGIN_CONTEXTS,
    ),
    (1, ("uuid", "digits"), _SECRET_CONTEXTS[::2]),
    (
        0,
        ("hex", "uuid", "digits", "base64", "dotted"),
        _BENIGN_CONTEXTS + _PROSE_CONTEXTS,
    ),
    (
        0,
        ("word", "shouted", "snake_case", "camel_case", "file"),
        _BENIGN_CONTEXTS[-3:] + _PROSE_CONTEXTS,
    ),
    (0, ("shouted", "digits"), _PROSE_CONTEXTS[:1] * 4),
    (
        0,
        ("placeholder", "masked", "variable", "call", "word"),
        _SECRET_CONTEXTS[::2] + _URL_LOGIN_CONTEXTS,
    ),
)


def _pseudo_random_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("case", "nth", lit(salt)), lit(upper_bound)).cast("int")


def _values(words: Sequence[Column]) -> dict[str, Column]:
    """Return a pseudo-random value expression per kind, seeded by the row's ``case`` and ``nth``."""
    hex_digest = sha2(concat_ws("/", "case", "nth"), 512)
    base64 = regexp_replace(F.base64(unhex(hex_digest)), r"\s", "")
    alphanumeric = translate(base64, "+/=", "")
    digits = regexp_replace(hex_digest, "[a-f]", "")

    def random_slice(
        source: Column, min_length: int, max_length: int, start: int = 1
    ) -> Column:
        return substring(
            source,
            start,
            min_length + _pseudo_random_int("length", max_length - min_length + 1),
        )

    jwt_segments = (random_slice(alphanumeric, 17, 26, start) for start in (1, 27, 53))
    return {
        "cloud_key": concat(lit("AKIA"), upper(random_slice(alphanumeric, 16, 16))),
        "forge_token": concat(lit("ghp_"), random_slice(alphanumeric, 36, 36)),
        "chat_token": concat_ws(
            "-",
            lit("xoxb"),
            random_slice(digits, 10, 13),
            random_slice(alphanumeric, 24, 24),
        ),
        "payment_key": concat(lit("sk_live_"), random_slice(alphanumeric, 24, 48)),
        "web_token": format_string("eyJ%s.eyJ%s.%s", *jwt_segments),
        "private_key": format_string(_PRIVATE_KEY_TEMPLATE, base64),
        "hex": random_slice(hex_digest, 12, 64),
        "letters_and_digits": random_slice(alphanumeric, 10, 48),
        "base64": random_slice(base64, 20, 64),
        "passphrase": concat(initcap(words[0]), random_slice(digits, 2, 4), lit("!")),
        "uuid": regexp_replace(hex_digest, _UUID_GROUPS_PATTERN, "$1-$2-$3-$4-$5"),
        "digits": random_slice(digits, 8, 20),
        "dotted": regexp_replace(random_slice(digits, 6, 9), r"(..)(?=.)", "$1."),
        "word": concat(*words[:2]),
        "shouted": upper(random_slice(concat(*words), 16, 28)),
        "snake_case": concat_ws("_", *words[:3]),
        "camel_case": concat(*map(initcap, words[:3])),
        "file": concat_ws("/", *words[:3], random_slice(digits, 0, 4)),
        "placeholder": format_string("your_%s_here", words[0]),
        "masked": repeat(lit("x"), 8 + _pseudo_random_int("length", 24)),
        "variable": format_string("${%s_%s}", *map(upper, words[:2])),
        "call": format_string("%s.get_%s()", *words[:2]),
    }


def generate_starter_findings(
    spark: SparkSession, corpus_words: Sequence[str], rows_per_case: int = 16
) -> DataFrame:
    """Generate ``rows_per_case`` labelled findings for each value kind and context.

    Output columns: ``candidate, before, after, path, label``.
    """
    cases = [
        {"label": label, "kind": kind, "setting": context}
        for label, kinds, contexts in _CASES
        for kind, context in product(kinds, contexts)
    ]
    indexed_cases = ({**case, "case": case_id} for case_id, case in enumerate(cases))
    vocabulary = [*_COMMON_WORDS, *corpus_words]
    word_indices = array(
        *(_pseudo_random_int(f"word {i}", len(vocabulary)) for i in range(6))
    )
    samples_df = (
        create_literal_df(
            spark, indexed_cases, "case int, label int, kind string, setting string"
        )
        .withColumn("nth", explode(sequence(lit(1), lit(rows_per_case))))
        .withColumn(
            "words",
            transform(word_indices, lambda i: split(lit(" ".join(vocabulary)), " ")[i]),
        )
    )
    *value_words, word_before, word_after = (col("words")[i] for i in range(6))
    value_exprs = (
        when(col("kind") == kind, value) for kind, value in _values(value_words).items()
    )
    delimiter = when(col("setting").isin(*_URL_LOGIN_CONTEXTS), "@").otherwise(" ")
    return samples_df.select(
        coalesce(*value_exprs).alias("candidate"),
        concat_ws(" ", word_before, "setting").alias("before"),
        concat(delimiter, word_after).alias("after"),
        lit(list(_PATHS))[_pseudo_random_int("path", len(_PATHS))].alias("path"),
        "label",
    )
