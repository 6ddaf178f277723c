"""Score abusive terms in text by edit distance and surrounding context."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimwright.llm.fuzzy_lexicon import FuzzyLexicon, Match
from claimwright.llm.tasks import get_worker_cached
from claimwright.llm.words import Words

# Score multipliers for matches at edit distance 0, 1 and 2.
SPELLING_WEIGHTS = (1.0, 0.6, 0.15)
# Score multipliers for a term that is quoted, follows a reported-speech cue, or addresses the reader.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.4, 2.0
# Context window sizes, in words on each side, for quotation marks and cue words.
QUOTE_WINDOW, CUE_WINDOW = 20, 4

# Cue words in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes quote quoted called calling word words term slur insult"
    " sagte schrieb zitat nannte wort begriff"
    " dit écrit citation traité mot terme"
    " dijo escribió cita llamó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir bist tu toi vous tú eres usted".split()
)

_UNICODE_QUOTE_PATTERN = "[“”„«»]"
# Non-ASCII punctuation, whitespace, symbols and emoji.
_UNICODE_SEPARATOR_PATTERN = r"[\x{80}-\x{A9}\x{AB}-\x{B4}\x{B6}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
_IS_LETTER_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Symbols treated as obfuscated letters when they occur inside a word, as in "id!ot".
_IS_OBFUSCATION_BYTE = np.array([chr(byte) in "@$*!#" for byte in range(256)])
_QUOTE_PATTERN = re.compile(rb'(\S?)"(?=(\S?))')


class NormalisedWords(Words):
    """Lowercased word tokens with punctuation removed."""

    def __init__(self, texts: pa.Array):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_QUOTE_PATTERN, '"'
        )
        super().__init__(
            pc.replace_substring_regex(normalised, _UNICODE_SEPARATOR_PATTERN, " ")
        )

    def _word_bytes(self) -> np.ndarray:
        in_word = _IS_LETTER_BYTE[self.data]
        in_word[1:-1] |= (
            _IS_OBFUSCATION_BYTE[self.data[1:-1]] & in_word[:-2] & in_word[2:]
        )
        return in_word


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive ``terms``, their ``weights``, and ``ordinary_words`` excluded from fuzzy matching."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    ordinary_words: frozenset[str] = frozenset()


class LexiconHits:
    """Lexicon matches in a batch of texts. Hit ``i`` has word index ``places[i]`` and score ``scores[i]``."""

    def __init__(self, lexicon: Lexicon, texts: pa.Array):
        self.words = NormalisedWords(texts)
        vocabulary, self._word_numbers = self.words.distinct()
        self._vocabulary = vocabulary.to_pylist()
        matches = _match_words(lexicon, self._vocabulary)
        self.places = np.flatnonzero(np.isin(self._word_numbers, list(matches)))
        self.owners = np.searchsorted(self.words.bounds, self.places, "right") - 1
        word_ids = self._word_numbers[self.places].tolist()
        self.spellings = [self._vocabulary[word_id] for word_id in word_ids]
        self.matches = [matches[word_id] for word_id in word_ids]
        base_scores = np.array(
            [
                lexicon.weights[term_id] * SPELLING_WEIGHTS[edits]
                for edits, term_id in self.matches
            ]
        )
        self.scores = base_scores * self._context_factors()

    @property
    def totals(self) -> np.ndarray:
        """The total score for each text."""
        return np.bincount(self.owners, self.scores, len(self.words.counts)).astype(
            float
        )

    def _context_factors(self) -> np.ndarray:
        quoted = np.array(
            list(map(self._is_quoted, self.places.tolist(), self.owners.tolist())), bool
        )
        reported = self._has_cue(REPORTED_SPEECH_WORDS, np.arange(-CUE_WINDOW, 0))
        addressed = (
            self._has_cue(SECOND_PERSON_WORDS, np.arange(-CUE_WINDOW, CUE_WINDOW + 1))
            & ~quoted
        )
        return (
            np.where(quoted, QUOTED, 1)
            * np.where(reported, REPORTED, 1)
            * np.where(addressed, ADDRESSED, 1)
        )

    def _has_cue(self, cues: frozenset[str], offsets: np.ndarray) -> np.ndarray:
        first = self.words.bounds[self.owners]
        last = self.words.bounds[self.owners + 1] - 1
        windows = self._word_numbers[
            np.clip(self.places[:, None] + offsets, first[:, None], last[:, None])
        ]
        cue_ids = [
            word_id
            for word_id in np.unique(windows).tolist()
            if self._vocabulary[word_id] in cues
        ]
        return np.isin(windows, cue_ids).any(axis=1)

    def _is_quoted(self, word_idx: int, text_idx: int) -> bool:
        """Return whether the nearest quotation marks before and after the word can open and close a quotation."""
        words = self.words
        left_idx = word_idx - QUOTE_WINDOW - 1
        right_idx = word_idx + QUOTE_WINDOW + 1
        start = (
            words.ends[left_idx] - 1
            if left_idx >= words.bounds[text_idx]
            else words.text_bounds[text_idx]
        )
        end = (
            words.starts[right_idx] + 1
            if right_idx < words.bounds[text_idx + 1]
            else words.text_bounds[text_idx + 1]
        )
        before = words.data[start : words.starts[word_idx] + 1].tobytes()
        after = words.data[words.ends[word_idx] - 1 : end].tobytes()
        if b'"' not in before or b'"' not in after:
            return False
        opening_left, opening_right = _QUOTE_PATTERN.findall(before)[-1]
        closing_left, closing_right = _QUOTE_PATTERN.findall(after)[0]
        return (not opening_left or _is_letter(opening_right)) and bool(
            closing_left or not closing_right
        )


def is_misspelling(terms: tuple[str, ...], words: pa.Array) -> pa.Array:
    """Return whether each word is a fuzzy, but not exact, match for a term."""
    matches = map(get_worker_cached(FuzzyLexicon, terms).match, words.to_pylist())
    return pa.array([bool(match and match.edits) for match in matches], pa.bool_())


def _is_letter(character: bytes) -> bool:
    return bool(character) and bool(_IS_LETTER_BYTE[character[0]])


def _match_words(lexicon: Lexicon, words: list[str]) -> dict[int, Match]:
    """Return exact and fuzzy matches keyed by word index, excluding fuzzy matches on ``ordinary_words``."""
    return {
        word_id: match
        for word_id, match in enumerate(
            map(get_worker_cached(FuzzyLexicon, lexicon.terms).match, words)
        )
        if match and not (match.edits and words[word_id] in lexicon.ordinary_words)
    }
