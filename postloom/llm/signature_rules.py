"""The signature rule format, and extraction of the keywords a rule requires in order to match."""

import re
from itertools import product
from typing import NamedTuple

KEYWORDS_PER_RULE = 3

_INNERMOST_GROUP = re.compile(r"\(([^()]*)\)(\?|\{\d+,\d+\})?")
_WORD_END = re.compile(r"\(? |[)|]|$")
_WORD_PART = re.compile(r"(?:\[(\w+)\]|<([\w|]+)>|([^\W_]))(\??)")


class Rule(NamedTuple):
    """A regular expression over lower-case words separated by single spaces, matching whole words only.

    ``_`` is a single-word wildcard. Optional words include their leading space inside the group, as in
    ``under( the)? gpl``. Alternatives must be enclosed in a group.
    """

    label: str
    confidence: float
    pattern: str

    def keywords(self) -> list[list[str]]:
        """Return the spellings of the longest words that every match must contain."""
        required = [
            spellings
            for word in self._outline().split(" ")
            if (spellings := _expand_spellings(word))
        ]
        if not required:
            raise ValueError(
                f"The rule {self.pattern!r} has no word that it always needs."
            )
        return sorted(required, key=lambda spellings: -min(map(len, spellings)))[
            :KEYWORDS_PER_RULE
        ]

    def _outline(self) -> str:
        """Simplify the pattern, rewriting alternations within a word as ``<a|b>`` and all other groups as ``_``."""

        def simplify_group(group: re.Match) -> str:
            content, quantifier = group[1], group[2] or ""
            starts_new_word = all(
                alternative.startswith(" ")
                for alternative in re.sub("<.*?>", "_", content).split("|")
            )
            if starts_new_word and _WORD_END.match(group.string, group.end()):
                return " _"
            is_alternation = re.fullmatch(
                r"[^\W_]+(\|[^\W_]+)*", content
            ) and quantifier in ("", "?")
            return f"<{content}>{quantifier}" if is_alternation else "_"

        simplified = self.pattern
        while _INNERMOST_GROUP.search(simplified):
            simplified = _INNERMOST_GROUP.sub(simplify_group, simplified)
        if "|" in re.sub("<.*?>", "", simplified):
            raise ValueError(
                f"The rule {self.pattern!r} has alternatives outside a group."
            )
        return simplified


def _expand_spellings(word: str) -> list[str]:
    """Return all spellings of a word in a simplified pattern, or ``[]`` if it is open-ended or can be empty."""
    parts = list(_WORD_PART.finditer(word))
    if "".join(part[0] for part in parts) != word:
        return []
    alternatives = [
        [*(part[1] or (part[2] or part[3]).split("|")), *[""] * len(part[4])]
        for part in parts
    ]
    spellings = sorted({"".join(combination) for combination in product(*alternatives)})
    return [] if "" in spellings else spellings
