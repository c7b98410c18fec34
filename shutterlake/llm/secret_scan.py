"""Detection and masking of credentials, using known patterns and sliding-window Shannon entropy.

A candidate is a long run of characters from one alphabet, such as Base64. As a window slides over it, each step updates
only the counts of the entering and leaving characters. A candidate is a secret if any window reaches its rule's entropy
threshold and the candidate is not allow-listed. The whole scan is a single column expression with no shuffle.
Positions are 0-based code point offsets with exclusive ends.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    get,
    instr,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shutterlake.llm.matches import (
    extract_substrings,
    bind_once,
    matches,
    make_text_range,
)

MASK = "[SECRET]"
# Entropy is summed in fixed-point arithmetic so that rounding errors do not accumulate along a candidate.
ENTROPY_SCALE = 1 << 32
# Long candidates are scanned in overlapping chunks, stopping at the first chunk with a high-entropy window.
WINDOWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` is the secret; it must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Matches runs of an ASCII ``alphabet`` containing a ``window`` with at least ``min_bits`` of entropy per character.

    A run adjacent to a character in ``apart_from`` is treated as part of a larger token and is not a candidate.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    apart_from: str = ""


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 32, 3.1),
    EntropyRule("entropy_upper", string.ascii_uppercase + string.digits, 16, 3.3),
    EntropyRule(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
    EntropyRule(
        "entropy_letters",
        string.ascii_letters,
        20,
        3.3,
        apart_from=string.digits + "+/",
    ),
)

# Gibberish heuristics: six consecutive consonants, bigrams that are rare in natural language, or frequent case changes.
GIBBERISH_PATTERN = r"(?i:[b-dfgj-np-tv-xz]{6}|q[a-tv-z]|j[b-df-hj-np-tv-xz]|v[b-df-hjkmpqtv-xz]|[bdfghjkmpqvwz]x)|(?:[a-z][A-Z].?){4}"

# Known false positives: high-entropy candidates that are not secrets.
ALLOW_LIST = (
    # Words, numbers and paths: no letter is adjacent to a digit, and no long run of letters is gibberish.
    rf"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|(?=[A-Za-z]{{16}}).{{0,14}}(?:{GIBBERISH_PATTERN})))",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    # UUIDs and Subresource Integrity hashes.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:256|384|512)-",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. ``allow_list`` regexes are searched in entropy candidates and do not apply to ``shapes``."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST


def secret_spans(
    text: Column, rules: SecretRules = SecretRules(), whole_matches: bool = False
) -> Column:
    """Return an array of spans (``kind``, ``start``, ``end``) sorted by start, then rule order; empty for null text.

    Matches of one kind are leftmost and non-overlapping, while different kinds may overlap. A pattern's span covers
    only the secret, or with ``whole_matches`` the entire match, including a prefix such as ``token=``.
    """
    text = coalesce(text, lit(""))
    matches_by_rule = [
        _find_pattern_matches(text, rule, whole_matches) for rule in rules.shapes
    ]
    matches_by_rule += [
        _find_high_entropy_matches(text, rule, rules.allow_list)
        for rule in rules.classes
    ]
    kinds = lit([rule.kind for rule in (*rules.shapes, *rules.classes)])

    def to_sort_keys(rule_matches: Column, rule_index: Column) -> Column:
        return transform(
            rule_matches,
            lambda match: array(
                match["end"] - F.length(match["value"]), rule_index, match["end"]
            ),
        )

    def to_span(sort_key: Column) -> Column:
        return struct(
            kinds[sort_key[1]].alias("kind"),
            sort_key[0].alias("start"),
            sort_key[2].alias("end"),
        )

    return transform(
        sort_array(flatten(transform(array(*matches_by_rule), to_sort_keys))), to_span
    )


def find_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`secret_spans` as ``spans``. Rows are scanned independently of their ids."""
    return docs.select(
        "doc_id", secret_spans(docs["text"], rules, whole_matches).alias("spans")
    )


def mask_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = MASK
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with ``mask``, preserving all rows and columns.

    Texts without secrets, including nulls, are left unchanged. If present, ``n_chars`` is recomputed for masked texts.
    """
    text = docs["text"]
    masked = bind_once(
        secret_spans(text, rules),
        lambda spans: when(size(spans) > 0, _replace(text, spans, mask)),
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        docs.select(struct("*").alias("row"), masked.alias("masked"))
        .select(row.alias("row"))
        .select("row.*")
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any window of a string over ``alphabet``.

    The result is null if the string is shorter than ``window``. The entropy of a window is
    ``log2(window) - mass / window``, where ``mass`` is the sum of ``n * log2(n)`` over its character counts ``n``.
    """
    masses = [
        round(ENTROPY_SCALE * count * math.log2(count or 1))
        for count in range(window + 2)
    ]
    mass_deltas = expr(
        f"array({', '.join(f'{upper - lower}L' for lower, upper in zip(masses, masses[1:]))})"
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def find_min_mass(codes: Column) -> Column:
        def step(acc: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = get(codes, index - window)
            counts = acc["counts"]
            added_mass = mass_deltas[
                counts[entering] - entering.eqNullSafe(leaving).cast("int")
            ]
            mass = (
                acc["mass"]
                + added_mass
                - when(index >= window, mass_deltas[counts[leaving] - 1]).otherwise(0)
            )
            updated_counts = transform(
                counts,
                lambda n, code: n
                + (code == entering).cast("int")
                - code.eqNullSafe(leaving).cast("int"),
            )
            return make_state(
                updated_counts,
                mass,
                when(index >= window - 1, least(acc["least"], mass)),
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(None).cast("long"),
        )
        return aggregate(transform(codes, lambda _, index: index), initial_state, step)[
            "least"
        ]

    characters = array_remove(split(value, ""), "")
    min_mass = bind_once(
        transform(characters, lambda character: instr(lit(alphabet), character) - 1),
        find_min_mass,
    )
    return math.log2(window) - min_mass / (ENTROPY_SCALE * window)


def _find_pattern_matches(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return (
            regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )

    valid_matches = F.filter(
        matches(text, rule.pattern),
        lambda match: F.length(extract_secret(match)) >= rule.min_length,
    )
    return (
        valid_matches
        if whole_matches
        else transform(
            valid_matches, lambda match: match.withField("value", extract_secret(match))
        )
    )


def _find_high_entropy_matches(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def has_high_entropy_window(candidate: Column) -> Column:
        def chunk_meets_threshold(start: Column) -> Column:
            chunk = substring(
                candidate, start, WINDOWS_PER_CHUNK + rule.window - 1
            ).cast("string")
            return (
                max_window_entropy(chunk, rule.alphabet, rule.window) >= rule.min_bits
            )

        last_start = F.length(candidate) - rule.window + 1
        return exists(
            sequence(lit(1), last_start, lit(WINDOWS_PER_CHUNK)), chunk_meets_threshold
        )

    def is_secret(match: Column) -> Column:
        return ~match["value"].rlike(allow_pattern) & bind_once(
            match["value"].cast("binary"), has_high_entropy_window
        )

    run_chars = re.escape(rule.alphabet)
    token_chars = re.escape(rule.alphabet + rule.apart_from)
    return F.filter(
        matches(
            text,
            f"(?<![{token_chars}])[{run_chars}]{{{rule.window},}}+(?![{token_chars}])",
        ),
        is_secret,
    )


def _replace(text: Column, spans: Column, mask: str) -> Column:
    """Mask the spans. With starts and ends sorted independently, gaps occur exactly where an end precedes the next start."""
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(F.length(text)))
    gap_ranges = zip_with(
        gap_starts, gap_ends, lambda start, end: make_text_range(start, end - start)
    )
    gaps = F.filter(
        gap_ranges,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size(spans)),
    )
    return array_join(extract_substrings(text, gaps), mask)
