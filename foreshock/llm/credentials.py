"""Detect and redact passwords, keys and tokens in text.

Three fixed formats are always reported. In addition, every value in a credential context is scored by guess cost. The
resulting segmentation distinguishes strong secrets and weak passwords from placeholders and ordinary words.

The dictionary can be a table of any size. Candidate values are extracted first and their substrings are joined to the
dictionary, so each distinct value is scored once, using only the words it contains.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from foreshock.llm.frames import document_key, pack_rows, unpack_rows, expand_struct
from foreshock.llm.guess_cost import (
    LEET_SUBSTITUTIONS,
    LEET_TRANSLATION_TABLE,
    MIN_PATTERN_LENGTH,
    Dictionary,
    Segment,
    estimate_guess_cost,
)
from foreshock.llm.tasks import apply_per_row
from foreshock.operators.joins import LookupTable, lookup, union_all
from foreshock.sources.workspace import materialize

FORMAT_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*FORMAT_KINDS, "strong", "weak")
FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, value: string, may_be_prose: boolean>>"
STRENGTH_SCHEMA = (
    "bits double, pieces array<string>, is_secret boolean, is_secret_in_prose boolean"
)

STRONG_BITS = 40
MIN_ASSIGNED_LENGTH = 6
MIN_VALUE_LENGTH = 4

# Longer runs of letters are not natural-language words. Long values are searched for words in chunks.
WORD_LENGTHS = range(MIN_PATTERN_LENGTH, 33)
CHUNK_LENGTH = 256

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FORMAT_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Credential contexts. In each pattern, the last matched group captures the value.
_NAME = r"(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|(?:api|access|private|secret)[_-]?key|\bpass|\bpin)"
_VALUE = r"""(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;]*[^\s"',;.]))"""
CONTEXT_PATTERNS = (
    re.compile(rf"""(?ai){_NAME}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE}"""),
    re.compile(rf"(?ai)--{_NAME} +(?!-){_VALUE}"),
    re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
)
# This context also matches prose, so a purely alphabetic value must be a known password.
LOOSE_CONTEXT_PATTERN = re.compile(
    rf"(?ai)(?:{_NAME} +(?:is|was):?|\bbearer) +{_VALUE}"
)
# Prefilter: a text without any of these keywords cannot match an assignment or context pattern.
CONTEXT_KEYWORDS = ("pass", "pwd", "secret", "token", "key", "pin", "bearer", "://")

# Words commonly used as passwords, most frequent first.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon master login secret sunshine princess football baseball "
    "shadow superman batman trustno hunter starwars freedom whatever summer winter spring autumn root guest abc"
).split()
# Words that are placeholders for a credential or describe one.
PLACEHOLDER_WORDS = (
    "your yours here goes insert enter replace change changeme example sample dummy placeholder todo redacted removed "
    "hidden none null nil true false empty undefined unknown string required optional missing invalid incorrect expired"
).split()
NAME_WORDS = "the api key token value user name new old".split()
TEMPLATE_PATTERN = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{\{.*|\{\w*\}|<.*>|%\(\w+\)s|[A-Za-z_][\w.]*[(\[][\w.]*[)\]]?|[*xX•#._-]+"
)


def rank_words_by_frequency(documents: DataFrame) -> DataFrame:
    """Build a dictionary from the corpus. The ``rank`` of each ``word`` is the number of words at least as frequent."""
    words = documents.select(
        explode(array_distinct(split("text", r"\P{L}+"))).alias("word")
    )
    doc_frequencies = (
        words.filter(length("word").between(WORD_LENGTHS[0], WORD_LENGTHS[-1]))
        .groupBy("word")
        .count()
    )
    # Exclude words that occur in only one document, as they may be secrets themselves.
    shared_words = (
        doc_frequencies.filter("count > 1")
        .groupBy(lower("word").alias("word"))
        .agg(F.sum("count").alias("uses"))
    )
    word_counts = materialize(shared_words)
    # With n total uses there are fewer than sqrt(2n) distinct counts, so the unpartitioned window stays small.
    rank = F.sum("count").over(Window.orderBy(desc("uses"))).alias("rank")
    ranks = LookupTable(
        word_counts.groupBy("uses").count().select("uses", rank), row_bytes=32
    )
    return ranks.join_to(word_counts, ["uses"], ["word"]).select("word", "rank")


def find_secrets(
    documents: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column listing the secrets in ``text``, sorted by start and then in ``SECRET_KINDS`` order.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, in code points. ``assign`` is an assignment of six
    or more characters to a password, secret, token or API key, spanning both name and value; ``access`` is a cloud
    access key; ``hex`` is a run of 24 or more hexadecimal digits. ``strong`` and ``weak`` are values in any credential
    context, with their guess cost in ``bits`` and their segment kinds in ``pieces``. The part to redact begins at
    ``value_start``, which differs from ``start`` only for assignments. Spans of different kinds may overlap, and secret
    values are not copied into the result. ``dictionary`` holds ordinary lowercase words; see
    :func:`rank_words_by_frequency`.

    Null or empty texts have no secrets. Texts and values are never truncated. Duplicate rows get identical results,
    and other columns pass through, including nulls. Empty input produces empty output.
    """
    scanned = documents.select(
        document_key().alias("key"),
        inline(apply_per_row(scan, FINDINGS_SCHEMA, "text")),
    )
    findings = materialize(scanned.distinct())
    candidates = findings.filter("value IS NOT NULL")
    strength_lookup = LookupTable(
        _estimate_strength(candidates.select("value").distinct(), dictionary),
        64 + 8 * octet_length("value"),
    )
    scored_secrets = strength_lookup.join_to(candidates, ["value"], ["key"]).filter(
        "if(may_be_prose, is_secret_in_prose, is_secret)"
    )
    strength = when(col("bits") >= STRONG_BITS, "strong").otherwise("weak")

    secret = struct("kind", "start", "end", "bits", "pieces", "value_start").alias(
        "secret"
    )
    precedence = array_position(lit(list(SECRET_KINDS)), col("kind"))
    sorted_secrets = sort_array(collect_list(struct("start", precedence, secret)))
    spans = union_all(
        findings.filter("value IS NULL"), scored_secrets.withColumn("kind", strength)
    )
    secrets_by_document = spans.groupBy("key").agg(
        sorted_secrets["secret"].alias("secrets")
    )
    secrets_lookup = LookupTable(
        secrets_by_document, 64 + 2 * octet_length(to_json("secrets"))
    )
    packed = pack_rows(documents, key=document_key(), part=spark_partition_id())
    return unpack_rows(
        secrets_lookup.join_to(packed, ["key"], ["part"]).selectExpr(
            "row", "coalesce(secrets, array()) AS secrets"
        )
    )


def _estimate_strength(values: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Score each ``value``, adding the columns of ``STRENGTH_SCHEMA``."""
    if dictionary is None:
        values_with_words = values.withColumn("words", lit(None).cast("string"))
    else:
        matched_words = lookup(
            materialize(_extract_candidate_words(values)),
            dictionary,
            ["word"],
            ["digest"],
            how="inner",
        )
        words = matched_words.groupBy("digest").agg(
            collect_list(struct("word", "rank")).alias("words")
        )
        # Hash collisions are harmless: a value only receives extra words that it does not contain.
        values_with_words = values.withColumn("digest", xxhash64("value")).join(
            words, "digest", "left"
        )
    return expand_struct(
        values_with_words, apply_per_row(price, STRENGTH_SCHEMA, "value", "words")
    ).drop("digest", "words")


def _extract_candidate_words(values: DataFrame) -> DataFrame:
    """Return each value's ``digest`` with every candidate ``word`` in it, with and without leetspeak decoding."""
    min_length = WORD_LENGTHS[0]
    max_length = WORD_LENGTHS[-1]
    spelling = explode(
        array_distinct(
            array(lower("value"), translate(lower("value"), *LEET_SUBSTITUTIONS))
        )
    )
    spellings = values.select(
        xxhash64("value").alias("digest"), spelling.alias("spelling")
    )
    chunk_pattern = lit(
        rf"(?=(\p{{L}}{{{min_length},{CHUNK_LENGTH + max_length}}}))\p{{L}}{{1,{CHUNK_LENGTH}}}"
    )
    chunks = spellings.select(
        "digest",
        explode(regexp_extract_all("spelling", chunk_pattern)).alias("letters"),
    )
    last_start = f"least({CHUNK_LENGTH}, length(letters) - {min_length - 1})"
    starts = chunks.selectExpr("*", f"explode(sequence(1, {last_start})) AS start")
    suffixes = starts.selectExpr(
        "digest", f"substr(letters, start, {max_length}) AS tail"
    )
    lengths = suffixes.selectExpr(
        "*", f"explode(sequence({min_length}, length(tail))) AS length"
    )
    return lengths.selectExpr("digest", "left(tail, length) AS word").distinct()


def redact(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each merged secret span in the output of :func:`find_secrets` with ``mask``, and drop ``secrets``."""

    def mask_secrets(text: str | None, secrets: list[dict]) -> str | None:
        unmasked_parts, masked_end = [], 0
        for start, end in sorted(
            (secret["value_start"], secret["end"]) for secret in secrets
        ):
            if start > masked_end or not unmasked_parts:
                unmasked_parts.append(text[masked_end:start])
            masked_end = max(masked_end, end)
        return text and mask.join([*unmasked_parts, text[masked_end:]])

    return scanned.withColumn(
        "text", apply_per_row(mask_secrets, "string", "text", "secrets")
    ).drop("secrets")


def scan(text: str | None) -> list[tuple]:
    """Return fixed-format matches with their kind, and values in credential contexts, as ``FINDINGS_SCHEMA`` tuples."""
    text = text or ""
    format_matches = (
        (kind, match)
        for kind, pattern in FORMAT_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    findings = [
        (kind, *match.span(), match.start(), None, None)
        for kind, match in format_matches
    ]
    lowered = text.lower()
    if any(keyword in lowered for keyword in CONTEXT_KEYWORDS):
        assignments = (
            match
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        )
        findings += [
            ("assign", *match.span(), match.start(2), None, None)
            for match in assignments
        ]
        candidate_spans = {
            match.span(match.lastindex): pattern is LOOSE_CONTEXT_PATTERN
            for pattern in (LOOSE_CONTEXT_PATTERN, *CONTEXT_PATTERNS)
            for match in pattern.finditer(text)
        }
        for (start, end), is_loose_context in candidate_spans.items():
            if end - start >= MIN_VALUE_LENGTH and not TEMPLATE_PATTERN.fullmatch(
                value := text[start:end]
            ):
                findings.append(
                    (
                        None,
                        start,
                        end,
                        start,
                        value,
                        is_loose_context and value.isalpha(),
                    )
                )
    return findings


def price(value: str, words: list[dict] | None) -> tuple[float, list[str], bool, bool]:
    """Score ``value`` as a ``STRENGTH_SCHEMA`` tuple. Its dictionary ``words`` rank after the built-in word lists."""
    builtin_ranks = {
        word: rank
        for rank, word in enumerate(
            (*COMMON_PASSWORDS, *PLACEHOLDER_WORDS, *NAME_WORDS), 1
        )
    }
    spellings = f"{value.lower()} {value.lower().translate(LEET_TRANSLATION_TABLE)}"
    ranks = {entry["word"]: len(builtin_ranks) + entry["rank"] for entry in words or ()}
    bits, segments = estimate_guess_cost(
        value,
        Dictionary(
            ranks
            | {word: builtin_ranks[word] for word in builtin_ranks if word in spellings}
        ),
    )
    return (
        bits,
        [segment.kind for segment in segments],
        _is_secret(segments, False),
        _is_secret(segments, True),
    )


def _is_secret(segments: list[Segment], may_be_prose: bool) -> bool:
    words = [segment.text.lower() for segment in segments if segment.kind == "word"]
    if any(
        segment.kind != "word" and segment.text.strip("_-. ") for segment in segments
    ):
        return not may_be_prose or all(segment.kind == "walk" for segment in segments)
    if any(word in PLACEHOLDER_WORDS for word in words):
        return False
    is_password = any(
        word.translate(LEET_TRANSLATION_TABLE) in COMMON_PASSWORDS or not word.isalpha()
        for word in words
    )
    return is_password or (len(words) > 1 and not may_be_prose)
