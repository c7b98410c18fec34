"""Detection and redaction of personal data (PII): pattern-matched identifiers and the words that disclose them.

Masking an address offers little protection if a nearby word co-occurs only with that address. Identifiers are therefore
treated as the protected entities of :mod:`shutterlake.llm.disclosure`, and any word that discloses one is generalised
or removed everywhere, including in documents without the identifier. Only built-in expressions are used, and counting
shuffles terms and contexts but never whole texts. Positions are 0-based code point offsets with exclusive ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shutterlake.llm.corpus import (
    DOC_KEY,
    select_keyed_docs,
    doc_key_columns,
    write_working_table,
)
from shutterlake.llm.disclosure import (
    WORD_PATTERN,
    DisclosurePolicy,
    compute_disclosure_scores,
    find_revealing_words,
    distinct_words,
)
from shutterlake.llm.matches import (
    extract_substrings,
    bind_once,
    matches,
    outermost_spans,
    make_text_range,
    replace_spans,
)
from shutterlake.operators.joins import (
    skew_safe_join,
    sparse_left_join,
    prefilter_by_keys,
)

GENERALISED, REMOVED = "generalised", "removed"


def _lower_case(value: Column) -> Column:
    return lower(value)


@dataclass(frozen=True)
class PiiRecognizer:
    """A recognizer for one kind of PII. ``entity`` normalises a match to its canonical form, or null if invalid."""

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = _lower_case


def _normalize_ip_address(value: Column) -> Column:
    normalized = regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", "")
    return when(
        normalized.rlike(r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        normalized,
    )


def _normalize_card_number(value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return when(
        F.length(digits).between(13, 19) & call_function("luhn_check", digits), digits
    )


def _normalize_phone_number(value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return when(F.length(digits).between(9, 15), digits)


# Matches are attempted only at the start of a character run, and possessive quantifiers prevent backtracking. This does
# not change the results, but avoids quadratic time and stack overflows on long runs.
PII_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiRecognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _normalize_ip_address
    ),
    PiiRecognizer("card", r"[0-9](?:[ -]?[0-9])++", _normalize_card_number),
    PiiRecognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = PII_RECOGNIZERS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Return each row's ``doc_id``, document key and PII ``spans`` (``kind``, ``start``, ``end``, ``replacement``).

    Spans are ordered by kind (recognizer order, then generalised words, then removed words) and then by start. Matches
    of one kind are leftmost and non-overlapping, while different kinds may overlap. Words inside an identifier are not
    reported separately. Null and empty texts have no spans, long texts are scanned in full, and identical texts get the
    same spans. Ids do not affect detection and may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = select_keyed_docs(docs)
    mentions = write_working_table(
        texts.select(
            "doc_id",
            *DOC_KEY,
            _find_mentions(col("text"), recognizers, policy).alias("mentions"),
        )
    )
    revealing_words = write_working_table(
        find_revealing_words(compute_disclosure_scores(texts, mentions, policy), policy)
    )
    joined = skew_safe_join(
        mentions,
        write_working_table(_locate_revealing_words(texts, revealing_words)),
        ["version"],
        "left",
    )

    def to_mask_span(mention: Column) -> Column:
        mask_by_kind = create_map(
            *(
                lit(text)
                for recognizer in recognizers
                for text in (recognizer.kind, f"[{recognizer.kind.upper()}]")
            )
        )
        return _make_span(
            mention["kind"],
            mention["start"],
            mention["end"],
            mask_by_kind[mention["kind"]],
        )

    def append_word_spans(spans: Column) -> Column:
        word_spans = F.filter(
            outermost_spans(concat(spans, "words")),
            lambda span: span["kind"].isin(GENERALISED, REMOVED),
        )
        return when(isnull("words"), spans).otherwise(
            concat(spans, sort_array(word_spans))
        )

    return joined.select(
        "doc_id",
        *DOC_KEY,
        bind_once(transform("mentions", to_mask_span), append_word_spans).alias(
            "spans"
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = PII_RECOGNIZERS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data` from ``text``, preserving all rows and columns.

    Identifiers are replaced by their kind, e.g. ``[EMAIL]``. Texts without spans, including nulls, are left unchanged
    and are not shuffled. If present, ``n_chars`` is recomputed for redacted texts.
    """
    detections = find_personal_data(docs, recognizers, policy).filter(size("spans") > 0)
    spans = write_working_table(
        detections.select("version", "spans").dropDuplicates(["version"])
    )
    with_spans = sparse_left_join(
        docs.select(*doc_key_columns(docs), struct("*").alias("row")),
        spans,
        ["version"],
    )
    redacted_text = when(
        isnotnull("spans"), replace_spans(col("row.text"), col("spans"))
    )

    row = col("row").withField("text", coalesce("rewritten", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("rewritten").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        with_spans.select("row", redacted_text.alias("rewritten"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_mentions(
    text: Column, recognizers: Sequence[PiiRecognizer], policy: DisclosurePolicy
) -> Column:
    """Return an array with the ``kind``, ``start``, ``end``, ``entity`` hash and ``context`` of each valid match."""

    def run_recognizer(recognizer: PiiRecognizer) -> Column:
        def to_mention(match: Column) -> Column:
            return struct(
                lit(recognizer.kind).alias("kind"),
                (match["end"] - F.length(match["value"])).alias("start"),
                match["end"].alias("end"),
                xxhash64(lit(recognizer.kind), recognizer.entity(match["value"])).alias(
                    "entity"
                ),
            )

        valid_matches = F.filter(
            matches(text, recognizer.pattern),
            lambda match: recognizer.entity(match["value"]).isNotNull(),
        )
        return transform(valid_matches, to_mention)

    def add_contexts(mentions: Column) -> Column:
        # Include one extra character on each side to detect whether the outermost words are truncated.
        margin = " " * (policy.context + 1)
        padded = when(size(mentions) > 0, concat(lit(margin), text, lit(margin)))
        context_ranges = transform(
            mentions,
            lambda mention: make_text_range(
                mention["start"], mention["end"] - mention["start"] + 2 * len(margin)
            ),
        )
        return zip_with(
            mentions,
            extract_substrings(padded, context_ranges),
            lambda mention, context: mention.withField("context", context),
        )

    return bind_once(concat(*map(run_recognizer, recognizers)), add_contexts)


def _locate_revealing_words(texts: DataFrame, revealing_words: DataFrame) -> DataFrame:
    """Return revealing word spans as ``words`` per ``version``. Offsets are computed only for affected texts."""
    doc_words = texts.select(
        "version", explode(distinct_words(col("text"))).alias("word")
    )
    affected_versions = write_working_table(
        prefilter_by_keys(doc_words, revealing_words, ["word"])
        .select("version")
        .distinct()
    )
    word_matches = prefilter_by_keys(texts, affected_versions, ["version"]).select(
        "version", inline(matches(col("text"), WORD_PATTERN))
    )
    candidates = prefilter_by_keys(
        word_matches.withColumn("word", lower("value")), revealing_words, ["word"]
    )
    occurrences = skew_safe_join(candidates.distinct(), revealing_words, ["word"])
    kind = when(isnull("stem"), REMOVED).otherwise(GENERALISED)
    span = _make_span(
        kind, col("end") - F.length("value"), col("end"), coalesce("stem", lit(""))
    )
    return occurrences.groupBy("version").agg(collect_list(span).alias("words"))


def _make_span(kind: Column, start: Column, end: Column, replacement: Column) -> Column:
    return struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    )
