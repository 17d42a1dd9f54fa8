"""Boolean trigram queries: what a text must contain for a pattern to match."""

from itertools import product
from re import _constants as kind
from re import _parser

GAP = "\0"
MOST_ALTERNATIVES = 64


def _alternatives(tree) -> list[str]:
    """Texts of which every match holds one; GAP stands for what is not known."""
    found = [""]
    for what, value in tree:
        if what is kind.LITERAL:
            options = [chr(value)]
        elif what is kind.IN and all(k is kind.LITERAL for k, _ in value) and len(value) <= 8:
            options = [chr(v) for _, v in value]
        elif what is kind.SUBPATTERN:
            options = _alternatives(value[-1])
        elif what is kind.BRANCH:
            options = [text for branch in value[1] for text in _alternatives(branch)]
        elif what is kind.MAX_REPEAT and value[:2] == (0, 1) and len(value[2]) == 1 and value[2][0][0] is kind.LITERAL:
            options = ["", chr(value[2][0][1])]
        elif what is kind.AT:
            options = [""]
        else:
            options = [GAP]
        if len(found) * len(options) > MOST_ALTERNATIVES:
            options = [GAP]
        found = [a + b for a, b in product(found, options)]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Lower-case trigrams, as alternatives of sets that must all occur.

    A text without every trigram of at least one set cannot match. None if
    some match may hold no trigram at all, so that no index helps.
    """
    sets = set()
    for text in _alternatives(_parser.parse(pattern)):
        parts = text.lower().split(GAP)
        sets.add(frozenset(part[i : i + 3] for part in parts for i in range(len(part) - 2)))
    smallest = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(sorted(s) for s in smallest)
