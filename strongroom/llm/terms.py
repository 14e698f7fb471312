"""Extract terms from text: lowercase words and their prefixes, written like ``stup*``.

Prefixes match word forms that do not appear in the training examples, in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from ahocorasick import Automaton

PREFIX_LENGTHS = range(3, 9)

_WORD_PATTERN = re.compile(r"\w+")
_PREFIX_WILDCARD = "*"


def distinct_terms(
    text: bytes, beginning_letters: Sequence[int] = PREFIX_LENGTHS
) -> set[str]:
    words = candidates = set(_WORD_PATTERN.findall(_decode_lowercase(text)))
    prefixes = set()
    for length in sorted(beginning_letters):
        candidates = [word for word in candidates if len(word) > length]
        prefixes.update([word[:length] for word in candidates])
    return words.union([prefix + _PREFIX_WILDCARD for prefix in prefixes])


class Vocabulary:
    """Maps terms to ids and matches them in untokenised text using Aho-Corasick."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._finder = Automaton()
        for pattern in {term.removesuffix(_PREFIX_WILDCARD) for term in terms}:
            word_id = self.numbers.get(pattern)
            prefix_id = self.numbers.get(pattern + _PREFIX_WILDCARD)
            self._finder.add_word(pattern, (len(pattern), word_id, prefix_id))
        self._finder.make_automaton()

    def __len__(self) -> int:
        return len(self.numbers)

    def count(self, text: bytes) -> tuple[list[int], list[int]]:
        """Return the sorted ids of the terms in a UTF-8 text and their occurrence counts."""
        padded = f" {_decode_lowercase(text)} "
        counts = Counter()
        for end_index, (length, word_id, prefix_id) in (
            self._finder.iter(padded) if self else ()
        ):
            if not _is_word_char(padded[end_index - length]):
                counts[
                    prefix_id if _is_word_char(padded[end_index + 1]) else word_id
                ] += 1
        term_ids = sorted(counts.keys() - {None})
        return term_ids, [counts[term_id] for term_id in term_ids]


def _decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _is_word_char(character: str) -> bool:
    return character.isalnum() or character == "_"
