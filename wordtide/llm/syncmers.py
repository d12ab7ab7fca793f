"""Document fingerprinting with closed syncmers (Edgar, 2021), using only column expressions.

A word k-mer is a closed syncmer if its minimum s-mer is its first or last. Selection is context-independent, so a
passage yields the same anchors wherever it appears, and any ``k - s`` consecutive k-mers include at least one.
About ``2 / (k - s + 1)`` of all k-mers are selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.common import bind
from wordtide.llm.corpus import sanitize_text

# Thai and Lao, kana, and CJK ideographs: the main scripts that are written without spaces.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# A word is a run of non-whitespace characters (split if very long), or a single character from those scripts.
_WORD = rf"[^\s{_UNSPACED_SCRIPTS}]{{1,48}}+|\S"

_HASH_BITS = 48


@dataclass(frozen=True)
class Syncmers:
    """Extracts closed syncmers of ``k`` lowercased words, using s-mers of ``s`` words."""

    k: int = 6
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s <= self.k - 2:
            raise ValueError("need 0 < s <= k - 2")

    def anchors(self, text: Column) -> Column:
        """Return the zero-based word ``position`` and the ``hash`` of each syncmer, in text order.

        Text too short to contain a syncmer is hashed whole as a single anchor. Null or blank text has no anchors.
        """
        words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_WORD), 0)
        return bind(
            F.transform(words, lambda word: F.xxhash64(word)), self._anchors_of_words
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``anchors`` and their string form, ``fingerprint``, for each row regardless of its ID."""
        anchors_df = docs.select("doc_id", self.anchors(F.col("text")).alias("anchors"))
        return anchors_df.withColumn("fingerprint", format_anchors(F.col("anchors")))

    def _anchors_of_words(self, word_hashes: Column) -> Column:
        def hash_window(position: Column, size: int) -> Column:
            return F.xxhash64(
                *(word_hashes[position + offset] for offset in range(size))
            )

        def find_syncmer_positions(smer_hashes: Column) -> Column:
            def is_closed_syncmer(position: Column) -> Column:
                first, *middle, last = (
                    smer_hashes[position + offset]
                    for offset in range(self.k - self.s + 1)
                )
                return F.least(first, last) <= (
                    F.least(*middle) if len(middle) > 1 else middle[0]
                )

            return F.filter(_window_starts(word_hashes, self.k), is_closed_syncmer)

        def build_anchors(positions: Column) -> Column:
            syncmers = F.transform(
                positions,
                lambda position: _anchor(position, hash_window(position, self.k)),
            )
            too_short = (F.size(positions) == 0) & (F.size(word_hashes) > 0)
            return F.when(
                too_short, F.array(_anchor(F.lit(0), F.xxhash64(word_hashes)))
            ).otherwise(syncmers)

        smer_hashes = F.transform(
            _window_starts(word_hashes, self.s),
            lambda position: hash_window(position, self.s),
        )
        return bind(bind(smer_hashes, find_syncmer_positions), build_anchors)


def format_anchors(anchors: Column) -> Column:
    """Format anchors as space-separated hexadecimal ``position:hash`` pairs."""
    formatted = F.transform(
        anchors,
        lambda anchor: F.concat_ws(
            ":", F.hex(anchor["position"]), F.hex(anchor["hash"])
        ),
    )
    return F.array_join(formatted, " ")


def likeness(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    num_shared = F.size(F.array_intersect(anchors["hash"], other_anchors["hash"]))
    return F.coalesce(
        F.try_divide(
            num_shared, F.size(F.array_union(anchors["hash"], other_anchors["hash"]))
        ),
        F.lit(1.0),
    )


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return the ``position`` and ``other_position`` of each hash shared by two texts, sorted by position.

    A copied passage appears as a run with a constant offset. If a hash repeats, its last occurrence in the first
    text is paired with its first occurrence in the other.
    """

    def tag_with_side(side: int, side_anchors: Column) -> Column:
        return F.transform(
            side_anchors,
            lambda anchor: F.array(anchor["hash"], F.lit(side), anchor["position"]),
        )

    def match_pair(left: Column, right: Column) -> Column:
        positions = F.struct(
            left[2].alias("position"), right[2].alias("other_position")
        )
        return F.when((left[0] == right[0]) & (left[1] < right[1]), positions)

    def match_adjacent(merged: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.zip_with(merged, F.slice(merged, 2, F.size(merged)), match_pair)
            )
        )

    return bind(
        F.sort_array(
            F.concat(tag_with_side(0, anchors), tag_with_side(1, other_anchors))
        ),
        match_adjacent,
    )


def _window_starts(words: Column, size: int) -> Column:
    """Return the start position of every sliding window of ``size`` words."""
    return F.when(
        F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)
    ).otherwise(F.array())


def _anchor(position: Column, hash_value: Column) -> Column:
    return F.struct(
        position.alias("position"),
        F.shiftrightunsigned(hash_value, 64 - _HASH_BITS).alias("hash"),
    )
