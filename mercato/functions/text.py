"""Text-key helpers.

Business keys in the feeds are meant to match without regard to case, accents or trailing
spaces. ``key`` folds a string to a plain one that is equal for all such spellings, so joins,
windows and grouping hash and compare bytes. A collation would answer the same, but every
comparison of a sort then calls the collator, which all tasks of a machine share.
Dotless 'ı' stays distinct from 'i', and 'й' from 'и', as in the root collation.

Labels that group "ignoring case and trailing spaces" (carrier names, payment methods) are
folded by ``fold_label``, which keeps accents.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCH_COLLATION = "UNICODE_CI_AI"

# Letters that match several others, and letters and quotes that match one without being composed of it.
EXPANDED = {"ß": "ss", "ĳ": "ij", "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st"}
ALIKE = dict(zip("ðđħłøǿςґ‑\u202f‘’‚‛“”„‟", "ddhlooσг‐ " + "'" * 4 + '"' * 4))
# Latin, Greek and Cyrillic letters, and full-width forms.
COMPOSED = (*range(0xA0, 0x530), *range(0x1E00, 0x2000), *range(0xFF01, 0xFF5F))
# Accents that follow their letter, soft hyphens and marks without width.
UNSEEN = "".join(map(chr, (*range(0x300, 0x363), *range(0x483, 0x48A), 0xAD, *range(0x200B, 0x2010),
                             *range(0x202A, 0x202F), *range(0x2060, 0x2065), 0xFEFF)))


def _base_letters() -> dict[str, str]:
    """Each lower-case letter with an accent, and the letter without it."""
    out = dict(ALIKE)
    for c in map(chr, COMPOSED):
        bare = "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x)).lower()
        if len(bare) == 1 and bare != c and c == c.lower() and c != "й" and (bare != " " or c == "\u00a0"):
            out.setdefault(c, ALIKE.get(bare, bare))
    return out


BASE_LETTERS = _base_letters()


def key(c: str | Column) -> Column:
    """The column as a matching key: case-, accent- and trailing-space-insensitive."""
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(F.rtrim(col))
    bare = low
    for letter, letters in EXPANDED.items():
        bare = F.replace(bare, F.lit(letter), F.lit(letters))
    bare = F.translate(bare, "".join(BASE_LETTERS) + UNSEEN, "".join(BASE_LETTERS.values()))
    # Most keys are ASCII and have no accents to drop.
    return F.when(F.octet_length(col) == F.char_length(col), low).otherwise(bare)


def same(a: str | Column, b: str | Column) -> Column:
    """Equality of two text keys; null if one of them is."""
    return key(a) == key(b)


def fold_label(c: str | Column) -> Column:
    """Lower-case and drop trailing spaces: the grouping and output form of free-text labels."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def contains_ci_ai(text: str | Column, term: str) -> Column:
    """Substring test ignoring case and accents (``LIKE '%term%'`` under the search collation)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.contains(F.collate(col, SEARCH_COLLATION), F.lit(term))


def char_len(c: str | Column) -> Column:
    """Length in characters, as the declared string lengths count."""
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(col)


def key_join(left, right, pairs: list[tuple[str, str]], how: str = "inner", broadcast_right: bool = False,
             unique_right: bool = False, folded: bool = False):
    """Join on text keys: ``pairs`` of (left column, right column) compared as text keys.

    The keys are first computed as columns, so that each is folded once for a row and not again in
    the join's sort. ``broadcast_right`` marks a right side of proven small size (a reference table)
    for broadcasting. ``unique_right`` says that the right side has about one row for each key: its rows are
    then looked up in a hash table for each partition, and neither side is sorted. ``folded`` says that the left
    columns hold keys already: they are used and kept as they are. Helper columns are dropped.
    """
    n = len(pairs)
    lk = [a for a, _ in pairs] if folded else [f"_jl{i}" for i in range(n)]
    rk = [f"_jr{i}" for i in range(n)]
    lhs = left if folded else left.withColumns({lk[i]: key(a) for i, (a, _) in enumerate(pairs)})
    rhs = right.withColumns({rk[i]: key(b) for i, (_, b) in enumerate(pairs)})
    if broadcast_right:
        rhs = F.broadcast(rhs)
    if unique_right:
        rhs = rhs.hint("shuffle_hash")
    cond = None
    for a, b in zip(lk, rk):
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    out = lhs.join(rhs, cond, how)
    helpers = [] if folded else lk
    return out.drop(*helpers, *([] if how in ("left_semi", "semi", "left_anti", "anti") else rk))
