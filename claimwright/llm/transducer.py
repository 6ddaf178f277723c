"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

A state is the suffix of the input whose tokenization still depends on what follows. Each transition consumes
one character and emits the number of tokens it finalizes.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

from claimwright.errors import SourceError
from claimwright.llm.automata import Machine, State

MAX_TRANSITIONS = 600_000

# Matches pre-tokens, which BPE merges never cross. Non-ASCII characters must first be mapped to their classes.
_PRETOKEN_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-zA-Z]+| ?\d+| ?[^\sa-zA-Z\d]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_CONTRACTION_PREFIXES = [["'", "r"], ["'", "v"], ["'", "l"]]
# Matches a character that starts a new pre-token regardless of earlier context.
_PRETOKEN_BOUNDARY = re.compile(r"(?<=[a-zA-Z])[^a-zA-Z]|(?<=\d)\D|(?<=\S)\s", re.ASCII)
_NO_MERGE = 1 << 30
_BLOCK_CHARS = 256


class PendingText(NamedTuple):
    """Text whose tokenization is not yet final.

    A token can end mid-character, so ``skip`` counts the bytes of the first character that are already finalized.
    """

    text: str = ""
    skip: int = 0

    @property
    def size(self) -> int:
        """The number of pending bytes, which uniquely identifies a state at a given position in a given text."""
        return len(self.text.encode()) - self.skip


class TokenTransducer(Machine):
    """A token-counting transducer built from a ``tokenizers`` JSON definition."""

    def __init__(self, definition: bytes, max_transitions: int = MAX_TRANSITIONS):
        super().__init__(max_transitions)
        merges, self._specials = _parse_tokenizer_definition(definition)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._token_starts = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._special_starts = tuple(
            {
                special[:size]
                for special in self._specials
                for size in range(1, len(special))
            }
        )
        self._classes = _CharacterClasses()
        self._boundaries = lru_cache(maxsize=1 << 16)(self._merge)

    def state_map(
        self, context: str | None, chunk: str, is_last: bool
    ) -> dict[int, tuple[int, int]]:
        """Map each possible entry state of a chunk to its exit state and emitted token count.

        ``context`` is a suffix of the preceding text, or None for the first chunk. States are identified by ``size``.
        """
        entry_states = (
            [PendingText()] if context is None else self._states_after(context)
        )
        runs = {entry.size: (entry, 0) for entry in entry_states}
        # Runs from different entry states converge quickly, so process each block once per distinct state.
        block_size = _BLOCK_CHARS if len(runs) > 1 else max(1, len(chunk))
        for start in range(0, len(chunk), block_size):
            steps = {
                label: _run_transitions(
                    self.state(label), chunk[start : start + block_size]
                )
                for label in dict(runs.values())
            }
            runs = {
                entry: (steps[label][0], n_tokens + steps[label][1])
                for entry, (label, n_tokens) in runs.items()
            }
        if is_last:
            return {
                entry: (0, n_tokens + self._count(*label))
                for entry, (label, n_tokens) in runs.items()
            }
        return {
            entry: (label.size, n_tokens) for entry, (label, n_tokens) in runs.items()
        }

    def advance(self, label: PendingText, symbol: str) -> tuple[PendingText, int]:
        text, skip = label.text + symbol, label.skip
        for special in self._specials:
            if text.endswith(special):
                return PendingText(), self._count(text.removesuffix(special), skip) + 1
        special_prefix = ""
        if text.endswith(self._special_starts):
            special_prefix = max(filter(text.endswith, self._special_starts), key=len)
        pretokens = self._pieces(text.removesuffix(special_prefix))
        if not pretokens or pretokens[-2:] in _CONTRACTION_PREFIXES:
            return PendingText(text, skip), 0
        *complete, last = pretokens
        pending, n_finalized = self._settle(last, 0 if complete else skip)
        return (
            PendingText(pending.text + special_prefix, pending.skip),
            self._count_pieces(complete, skip) + n_finalized,
        )

    def _states_after(self, context: str) -> Iterator[PendingText]:
        """Yield the possible states after a text ending in ``context``, assuming the pending text fits within it."""
        for start in _PRETOKEN_BOUNDARY.finditer(context.translate(self._classes)):
            if not any(
                context[start.start() - 1 : start.end()] in special
                for special in self._specials
            ):
                yield _run_transitions(
                    self.state(PendingText()), context[start.start() :]
                )[0]
                return
        yield PendingText()
        for start, first_char in enumerate(context):
            for skip in range(len(first_char.encode())):
                if _emits_nothing(
                    self.state(PendingText(first_char, skip)), context[start + 1 :]
                ):
                    yield PendingText(context[start:], skip)

    def _settle(self, pretoken: str, skip: int) -> tuple[PendingText, int]:
        """Return the pending remainder of an incomplete pre-token and the number of tokens that are already final.

        For any continuation, a token either ends at the current position or starts with a suffix of the pre-token,
        and the preceding bytes merge as they would in isolation. Boundaries common to all these cases are final.
        """
        # Keep the last two characters pending, since they determine where the pre-token ends.
        if len(pretoken) <= 2:
            return PendingText(pretoken, skip), 0
        encoded = pretoken.encode()
        data = encoded[skip:]
        candidate_ends = [
            end for end in range(len(data)) if data[end:] in self._token_starts
        ]
        # The last character of a whitespace run may belong to the next pre-token.
        candidate_ends += [len(data) - len(pretoken[-1].encode()), len(data)]
        boundary_mask = (2 << len(data) - len(pretoken[-2:].encode())) - 1
        for end in candidate_ends:
            boundary_mask &= self._boundaries(data[:end])
            if boundary_mask == 1:
                return PendingText(pretoken, skip), 0
        finalized_bytes = encoded[: skip + boundary_mask.bit_length() - 1]
        finalized_text = finalized_bytes.decode(errors="ignore")
        pending = PendingText(
            pretoken[len(finalized_text) :],
            len(finalized_bytes) - len(finalized_text.encode()),
        )
        return pending, boundary_mask.bit_count() - 1

    def _pieces(self, text: str) -> list[str]:
        if text.isascii():
            return _PRETOKEN_PATTERN.findall(text)
        return [
            text[match.start() : match.end()]
            for match in _PRETOKEN_PATTERN.finditer(text.translate(self._classes))
        ]

    def _count(self, text: str, skip: int) -> int:
        """Count the tokens in pending text, treating it as the end of the input."""
        return self._count_pieces(self._pieces(text), skip)

    def _count_pieces(self, pretokens: list[str], skip: int) -> int:
        n_tokens = 0
        for pretoken in pretokens:
            n_tokens += self._boundaries(pretoken.encode()[skip:]).bit_count() - 1
            skip = 0
        return n_tokens

    def _merge(self, data: bytes) -> int:
        """Apply the BPE merges to ``data`` and return a bitmask of token boundaries, including both ends."""
        parts = [data[index : index + 1] for index in range(len(data))]
        ranks = [self._ranks.get(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best_rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(best_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = self._ranks.get(
                    (parts[index - 1], parts[index]), _NO_MERGE
                )
            if index < len(ranks):
                ranks[index] = self._ranks.get(
                    (parts[index], parts[index + 1]), _NO_MERGE
                )
        boundary_mask = 1
        for part in reversed(parts):
            boundary_mask = boundary_mask << len(part) | 1
        return boundary_mask


class _CharacterClasses(dict):
    """Maps a code point to a representative ASCII character of the same class.

    Classes come from the ``tokenizers`` library, whose Unicode tables may differ from Python's.
    """

    def __init__(self):
        super().__init__((code_point, chr(code_point)) for code_point in range(128))
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __missing__(self, code_point: int) -> str:
        self[code_point] = next(
            (
                candidate
                for candidate in "a0!"
                if len(self._split(candidate + chr(code_point))) == 1
            ),
            "\n",
        )
        return self[code_point]


def _run_transitions(state: State, text: str) -> tuple[PendingText, int]:
    n_tokens = 0
    for character in text:
        state, emitted = state[character]
        if emitted:
            n_tokens += emitted
    return state.label, n_tokens


def _emits_nothing(state: State, text: str) -> bool:
    for character in text:
        state, emitted = state[character]
        if emitted:
            return False
    return True


def _parse_tokenizer_definition(
    definition: bytes,
) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Return the merges in rank order and the special tokens. Raise ``SourceError`` for an unsupported tokenizer."""
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported = [
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        tokenizer["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(token in other for token, other in permutations(special_tokens, 2)),
    ]
    if any(unsupported):
        raise SourceError("Only a plain byte-level BPE tokenizer can be compiled")

    # The byte-level alphabet maps printable bytes to themselves and the rest to code points starting at U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    char_to_byte = dict(
        zip(
            alphabet,
            sorted(range(256), key=lambda byte: chr(byte) not in alphabet),
            strict=True,
        )
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [
        (bytes(map(char_to_byte.get, left)), bytes(map(char_to_byte.get, right)))
        for left, right in pairs
    ], special_tokens
