"""Dense features for abusive language detection: insults, pronoun proximity, all-caps words and obfuscation."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shutterlake.llm.batches import TokenizedTexts

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    idiot idiots stupid moron morons imbecile dumb fool jerk loser losers scum bastard asshole bitch
    dummkopf trottel arschloch depp abruti crétin connard salaud imbécile idiota estúpido imbécil gilipollas cabrón
""".split()
SECOND_PERSON_PRONOUNS = """
    you your yours yourself youre u ur dich dir dein deine euch tu toi vous votre usted ustedes tú tus
""".split()

# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL\pL|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)
EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”‘’…"

STEM_LENGTH = 5
STEM_WILDCARD = "*"
# Minimum weight for a learned word to count as an insult, and maximum distance to a pronoun for it to be targeted.
STRONG_WEIGHT = 0.6
PROXIMITY_WORDS = 5


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (ending in ``*``) with toxicity weights between 0 and 1."""

    terms: pa.Array | list[str]
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, pa.array(self.terms, terms.type)).fill_null(-1)
        return np.append(self.weights, 0.0)[indices.to_numpy()]


class NormalizedWords:
    """Tokenized texts with a normalized form (``plain``), stem and obfuscation flag (``disguised``) per vocabulary entry."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts)
        lowered = pc.utf8_trim(pc.utf8_lower(self.words.vocabulary), EDGE_PUNCTUATION)
        lowered = pc.replace_substring(lowered, "'", "")
        is_obfuscated = pc.match_substring_regex(lowered, OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            [_deobfuscate(word) for word in lowered.filter(is_obfuscated).to_pylist()],
            lowered.type,
        )
        self.disguised = is_obfuscated.to_numpy(zero_copy_only=False)
        self.plain = pc.replace_with_mask(lowered, is_obfuscated, deobfuscated)
        self.stems = pc.utf8_replace_slice(
            self.plain, STEM_LENGTH, np.iinfo(np.int32).max, STEM_WILDCARD
        )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return the feature matrix, with one row per text."""
        words = self.words
        word_counts = np.maximum(words.counts, 1)
        char_counts = np.maximum(words.total(pc.utf8_length(words.vocabulary)), 1)
        is_known_insult = self._among(INSULTS)
        is_pronoun = self._among(SECOND_PERSON_PRONOUNS)
        learned_weights = lexicon.weigh(self.plain)
        is_insult = is_known_insult | (learned_weights >= STRONG_WEIGHT)

        columns = []
        for weights in (
            is_insult,
            is_known_insult,
            learned_weights,
            lexicon.weigh(self.stems),
            is_insult & self.disguised,
        ):
            positions = np.flatnonzero((weights > 0)[words.codes])
            sums, maxima = self._sum_and_max(positions, weights[words.codes[positions]])
            columns += [maxima, sums, sums / word_counts]
        columns += self._sum_and_max(*self._closeness(is_insult, is_pronoun))
        is_uppercase = pc.utf8_is_upper(words.vocabulary)
        columns += [
            words.total(mask) / word_counts
            for mask in (is_pronoun, self.disguised, is_uppercase)
        ]
        columns += [
            words.count_matches(pattern) / char_counts
            for pattern in (r"\p{Lu}", r"\p{P}", r"[!?]")
        ]
        return np.column_stack([*columns, np.log(word_counts)])

    def _among(self, terms: list[str]) -> np.ndarray:
        return pc.is_in(self.plain, pa.array(terms, self.plain.type)).to_numpy(
            zero_copy_only=False
        )

    def _sum_and_max(
        self, positions: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = self.words.rows[positions]
        maxima = np.zeros(len(self.words.counts))
        np.maximum.at(maxima, rows, values)
        return np.bincount(rows, values, len(maxima)), maxima

    def _closeness(
        self, is_insult: np.ndarray, is_pronoun: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each insult's position and inverse distance to the nearest pronoun in its text (0 if none is in range)."""
        insult_positions, pronoun_positions = (
            np.flatnonzero(mask[self.words.codes]) for mask in (is_insult, is_pronoun)
        )
        proximity = np.zeros(len(insult_positions))
        if len(pronoun_positions):
            next_indices = np.searchsorted(pronoun_positions, insult_positions)
            for nearest in (
                pronoun_positions.take(next_indices - 1, mode="clip"),
                pronoun_positions.take(next_indices, mode="clip"),
            ):
                distances = np.abs(nearest - insult_positions).clip(min=1)
                in_range = (
                    self.words.rows[nearest] == self.words.rows[insult_positions]
                ) & (distances <= PROXIMITY_WORDS)
                proximity = np.maximum(proximity, in_range / distances)
        return insult_positions, proximity


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1\1+", r"\1", re.sub(r"[*._]", "", word.translate(LEETSPEAK_TABLE))
    )
