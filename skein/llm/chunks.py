"""Texts cut where byte-level tokenizers never join characters.

Their split patterns put a single space in front of the word that follows and never let a
match run from a visible character into white space.  A cut between the two therefore always
falls between matches, and what one chunk becomes does not depend on its neighbours.  So each
distinct chunk needs encoding only once.
"""

from __future__ import annotations

import re

# Chunks that a worker remembers; when full, it starts afresh.
REMEMBERED = 200_000

_RUN = re.compile(r"\s |\0")
_CUT = re.compile(r"(?<=\S)(?= )")


def chunks(text: str) -> list[str]:
    """``text`` cut before every space that follows a visible character."""
    if _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")

