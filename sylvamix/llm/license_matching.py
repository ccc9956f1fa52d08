"""Match paragraphs against the names and boilerplate sentences of each license family."""

import re
from collections.abc import Iterable, Mapping
from itertools import pairwise

from sylvamix.llm.license_templates import SPELLINGS, LicenseFamily

# Reduced score for a license name followed by a qualifier that matches no known family.
QUALIFIED_MATCH_SCORE = 0.5
CONTEXT_CHARS = 60
WORD_SEPARATOR = r"[\W_]+"
# Matches a negation a few words before a name, unless a new clause or an exception intervenes.
NEGATION = re.compile(
    r"(?:\b(?:not|never|cannot|neither|nor|no longer|instead of|rather than)|n['’]t)"
    r"(?:\s+(?!but\b|except\b|unless\b|only\b|and\b)\w+){0,7}\s+\Z"
)
QUALIFIER = re.compile(
    r"-(?!only\b|or\b|style\b|licensed?\b|v?\d)\w|[ ]no(?:n|-|[ ]?[dr]e)"
)
CONJUNCTION = r"\s*(?:/|,?\s(?:and|or|and/or)\s+(?:the\s+)?)"


class TemplateMatcher:
    """Finds the license families a paragraph names or quotes, normalizing case and `SPELLINGS`."""

    def __init__(self, families: Mapping[str, LicenseFamily], min_match: float):
        self.min_match = min_match
        self._grants = {name for name, family in families.items() if family.names}
        self._sentences = [
            (name, _bigrams(x)) for name in families for x in families[name].sentences
        ]
        self._by_name = {
            _tokenize(x): name for name in families for x in families[name].names
        }
        self._by_label = {_tokenize(name): name for name in self._grants}
        self._name = re.compile(_alternation_pattern(self._by_name))
        self._label_before = re.compile(
            rf"({_alternation_pattern(self._by_label)}){CONJUNCTION}\Z"
        )
        self._label_after = re.compile(
            rf"{CONJUNCTION}({_alternation_pattern(self._by_label)})"
        )

    def matches(self, paragraph: str) -> dict[str, float | None]:
        """Return a match score for each family mentioned, or None for one that is only negated.

        The longest of overlapping names takes precedence. A bare family label matches when next to
        a name, as in "MIT or Apache-2.0". A rights-reserved notice is ignored if the paragraph also
        grants a license.
        """
        text = _normalize(paragraph)
        scores = {
            name: score
            for name, score in self.shares(paragraph).items()
            if score >= self.min_match
        }
        for match in self._name.finditer(text):
            family = self._by_name[_tokenize(match[0])]
            before = text[max(match.start() - CONTEXT_CHARS, 0) : match.start()]
            after = text[match.end() : match.end() + CONTEXT_CHARS]
            if NEGATION.search(before):
                scores.setdefault(family, None)
            elif QUALIFIER.match(after):
                scores[family] = scores.get(family) or QUALIFIED_MATCH_SCORE
            else:
                adjacent_labels = self._label_before.search(
                    before
                ), self._label_after.match(after)
                adjacent_families = [
                    self._by_label[_tokenize(label[1])]
                    for label in adjacent_labels
                    if label
                ]
                scores |= dict.fromkeys([family, *adjacent_families], 1.0)
        if any((scores.get(name) or 0) >= self.min_match for name in self._grants):
            return {
                name: score for name, score in scores.items() if name in self._grants
            }
        return scores

    def shares(self, paragraph: str) -> dict[str, float]:
        """Return, per family, the highest fraction of a boilerplate sentence's bigrams matched."""
        paragraph_bigrams = _bigrams(paragraph)
        overlaps = sorted(
            (len(bigrams & paragraph_bigrams) / len(bigrams), name)
            for name, bigrams in self._sentences
        )
        return {name: overlap for overlap, name in overlaps}


def _normalize(text: str) -> str:
    text = text.lower()
    for word, variants in SPELLINGS.items():
        text = re.sub(
            _alternation_pattern(variant.lower().split() for variant in variants),
            word.lower(),
            text,
        )
    return text


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", _normalize(text)))


def _bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(_tokenize(text)))


def _alternation_pattern(phrases: Iterable[Iterable[str]]) -> str:
    longest_first = sorted(
        (WORD_SEPARATOR.join(words) for words in phrases), key=len, reverse=True
    )
    return rf"\b(?:{'|'.join(longest_first)})\b"
