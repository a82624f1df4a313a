"""Dictionary segmentation of unspaced Han text by forward longest match.

Text is lower-cased and read left to right.  Where dictionary words start,
the longest one is a term; otherwise a single Han character is a term;
otherwise a maximal run of non-Han letters and digits is a term; any other
character is skipped.  Stop words are dropped afterwards, keeping the
position each term had before the drop.

The whole rule is one Java regular expression evaluated by
``regexp_extract_all`` inside the scan's code-generated stage, so segmenting
needs no shuffle and no Python.  The dictionary part of the expression is a
trie: at each character the engine follows one branch, found by a binary
search over character ranges, so the cost per character grows with the
logarithm of the dictionary's alphabet, not with its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.sources.lexicon import clean_lexicon

# A single Han character, and a run of letters or digits outside Han.
HAN_CHAR = r"\p{IsHan}"
NON_HAN_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Branches tried one after another before splitting by character range.
_LINEAR_BRANCHES = 6


def _char(c: str) -> str:
    if c.isalnum():
        return c
    return "\\x{%x}" % ord(c)


def _build_trie(words: Iterable[str]) -> dict:
    root: dict = {}
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}
    return root


def _node_pattern(node: dict) -> str:
    children = sorted(k for k in node if k)
    if not children:
        return ""
    body = _dispatch(children, node)
    return f"(?:{body})?" if "" in node else body


def _dispatch(chars: list[str], node: dict) -> str:
    if len(chars) <= _LINEAR_BRANCHES:
        return "(?:" + "|".join(_char(c) + _node_pattern(node[c]) for c in chars) + ")"
    mid = len(chars) // 2
    left, right = chars[:mid], chars[mid:]
    guard = f"(?=[{_char(left[0])}-{_char(left[-1])}])"
    return f"(?:{guard}{_dispatch(left, node)}|{_dispatch(right, node)})"


def dictionary_pattern(words: Iterable[str]) -> str:
    """A regex matching, at a position, the longest dictionary word there."""
    trie = _build_trie(w for w in words if w)
    return _node_pattern(trie)


def term_pattern(words: Iterable[str]) -> str:
    """The full segmentation rule as one regex for ``regexp_extract_all``."""
    dict_part = dictionary_pattern(words)
    parts = ([dict_part] if dict_part else []) + [HAN_CHAR, NON_HAN_RUN]
    return "|".join(parts)


class Lexicon:
    """Dictionary and stop words loaded from a lexicon table.

    A lexicon holds the words of a language and does not grow with the texts,
    so its distinct words are brought to the driver and shipped with the plan.
    """

    def __init__(self, words: list[str], stop_words: list[str]):
        self.words = words
        self.stop_words = stop_words
        self.pattern = term_pattern(words)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        entries = clean_lexicon(lexicon).distinct().collect()
        words = sorted({r.word for r in entries})
        stops = sorted({r.word for r in entries if r.kind == "stop"})
        return cls(words, stops)


def segment_terms(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept term: the ``keep`` columns, pos (0-based, before stop words), term."""
    terms = F.regexp_extract_all(F.lower(F.col(text)), F.lit(lexicon.pattern), 0)
    # posexplode_outer plus a null filter: a plain posexplode would let the
    # optimizer add a "has terms" filter that runs the segmentation twice.
    out = (
        docs.select(*keep, F.posexplode_outer(terms).alias("pos", "term"))
        .filter(F.col("term").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )
    if lexicon.stop_words:
        out = out.filter(~F.col("term").isin(lexicon.stop_words))
    return out


def segment_with_lexicon(docs: DataFrame, lexicon: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Segment with the words of a lexicon table."""
    return segment_terms(docs, Lexicon.from_table(lexicon), text, keep)
