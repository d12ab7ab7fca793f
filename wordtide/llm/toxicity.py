"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

The *raw score* is the total weight of a text's matches, divided by ``sqrt(n_words / 100)`` for texts over 100 words.
The final score is ``1 - exp(-raw_score)``, so one ordinary insult stays below the threshold while two in a short text
exceed it. Null or empty text scores 0. Rows are scored independently, regardless of their IDs.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import map_batches, columns_to_numpy, unnest
from wordtide.llm.corpus import resolve_labels, select_texts, sanitize_text
from wordtide.llm.folding import fold_words, strip_accents
from wordtide.operators.joins import lookup_join
from wordtide.storage import stored, temporary_tables

THRESHOLD = 0.7

# Common English insults and profanity, and phrases that are abusive even if used once. ``*`` matches any suffix.
INSULT_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "loser",
    "losers",
    "moron*",
    "motherfuck*",
    "scum",
    "scumbag*",
    "shit",
    "shitty",
    "slut",
    "sluts",
    "stupid",
    "whore*",
)
ABUSIVE_PHRASES = ("go to hell", "hope you die", "kill yourself", "piece of shit")
# Benign phrases that contain a term listed above, or one likely to be learned from labels.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "class clown",
    "idiot proof",
    "idiot savant",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

_REFERENCE_WORD_COUNT = 100
_MATCHES_SCHEMA = "array<struct<term: string, count: int>>"


class Lexicon:
    """Weighted words, phrases and ``stem*`` entries, plus exception phrases that suppress matches inside them.

    An entry without accents also matches accented spellings.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._automaton = Automaton()
        entries = [(term, term) for term in sorted(self.weights)] + [
            (phrase, "") for phrase in self.exceptions
        ]
        for raw_entry, term in entries:
            if words := fold_words(raw_entry):
                pattern = (
                    " " + " ".join(words) + ("" if raw_entry.endswith("*") else " ")
                )
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, text: str) -> tuple[Counter, int]:
        """Return the match count per term and the word count. Overlaps resolve to the leftmost-longest match."""
        words = fold_words(text)
        normalized = f" {' '.join(words)} "
        variants = (
            {normalized, strip_accents(normalized)} if len(self._automaton) else ()
        )
        candidates = {
            match for variant in variants for match in self._automaton.iter(variant)
        }
        counts, prev_end = Counter(), 0
        for start, _, end, term in sorted(
            (end - length + 1, -length, end, term) for end, (length, term) in candidates
        ):
            if start >= prev_end:
                prev_end = end
                if term:
                    counts[term] += 1
        return counts, len(words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``matches`` (terms with counts) for each row."""
        schema = f"doc_id long, score double, n_words long, matches {_MATCHES_SCHEMA}"
        return map_batches(
            select_texts(docs),
            lambda batch: (batch["doc_id"], *self._assess(batch["text"])),
            schema,
        )

    def score_of(self, text: Column) -> Column:
        """Return the toxicity score as a column expression."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._assess(texts)[0], pa.float64())

        return F.arrow_udf(score_batch, "double")(sanitize_text(text))

    def remove(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep only the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score_of(F.col("text")) < threshold)

    def _assess(self, texts: pa.Array) -> tuple[list, list, list]:
        scores, word_counts, matches = [], [], []
        for text in texts:
            counts, num_words = self.matches(text.as_py())
            raw_score = sum(
                self.weights[term] * count for term, count in counts.items()
            ) / _length_factor(num_words)
            scores.append(1 - math.exp(-raw_score))
            word_counts.append(num_words)
            matches.append(sorted(counts.items()))
        return scores, word_counts, matches


def english_lexicon() -> Lexicon:
    """Return a small English lexicon, for use without labels or as the base for a learned lexicon."""
    return Lexicon(
        dict.fromkeys(INSULT_TERMS, 1.0) | dict.fromkeys(ABUSIVE_PHRASES, 2.0),
        EXCEPTION_PHRASES,
    )


@dataclass(frozen=True)
class LexiconLearner:
    """Extends a lexicon with words and stems that predict toxicity in any language, and fits the term weights.

    Words are counted over all labelled documents. The fraction of a new term's occurrences in toxic documents must
    exceed ``min_precision`` and be statistically significant given the vocabulary size; the top ``max_terms`` terms
    are selected. Weights are fitted on a sample of at most ``max_fit_rows`` labelled documents with a match.
    """

    min_precision: float = 0.6
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    max_terms: int = 50_000
    max_fit_rows: int = 50_000

    def fit(
        self, docs: DataFrame, labels: DataFrame, base_lexicon: Lexicon | None = None
    ) -> Lexicon:
        """Fit a lexicon to ``labels`` (``doc_id`` and ``label``, 1 for toxic). Without labels, return ``base_lexicon``."""
        base_lexicon = base_lexicon or english_lexicon()
        with temporary_tables(docs.sparkSession):
            labelled = stored(
                lookup_join(select_texts(docs), resolve_labels(labels), ["doc_id"])
            )
            extended = Lexicon(
                dict.fromkeys(self._marked_terms(labelled), 1.0) | base_lexicon.weights,
                base_lexicon.exceptions,
            )
            matched = extended.score(labelled).filter(F.size("matches") > 0)
            matched = matched.join(
                labelled.select("doc_id", "label").distinct(), "doc_id"
            )
            sample = (
                matched.orderBy(F.xxhash64("doc_id"), "score")
                .limit(self.max_fit_rows)
                .toArrow()
            )
        if not len(sample):
            return base_lexicon
        term_matches = _TermMatches(sample, list(extended.weights))
        weights = term_matches.likeliest_weights(
            np.array(list(extended.weights.values()))
        )
        fitted = zip(
            extended.weights,
            weights.tolist(),
            term_matches.needed(weights),
            strict=True,
        )
        # Always keep stems: a stem gets no matches when all its known forms are terms, but it covers unseen forms.
        selected = {
            term: weight
            for term, weight, is_needed in fitted
            if is_needed or term in base_lexicon.weights or "*" in term
        }
        return Lexicon(selected, base_lexicon.exceptions)

    def _marked_terms(self, labelled: DataFrame) -> list[str]:
        counts = map_batches(
            labelled,
            _count_words,
            "term string, toxic long, clean long",
            batch_bytes=8 << 20,
        )
        word_counts = stored(
            counts.groupBy("term").agg(
                F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        vocab_size, total_toxic, total_clean = word_counts.agg(
            F.count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        if not total_toxic or not total_clean:
            return []

        prefixes = (
            F.when(F.length("term") >= length, F.substring("term", 1, length))
            for length in self.stem_lengths
        )
        word_stems = word_counts.withColumn(
            "stem", F.explode(F.array_compact(F.array(*prefixes)))
        )
        # Subtract each stem's top toxic count, or a single insult would flag every word that shares its prefix.
        stem_counts = word_stems.groupBy(F.concat("stem", F.lit("*"))).agg(
            F.sum("toxic") - F.max("toxic"), F.sum("clean")
        )

        base_rate = total_toxic / (total_toxic + total_clean)
        occurrences = F.col("toxic") + F.col("clean")
        candidates = word_counts.union(stem_counts).filter(
            F.col("toxic") > max(self.min_precision, base_rate) * occurrences
        )
        llr = _log_ratio("toxic", occurrences * base_rate) + _log_ratio(
            "clean", occurrences * (1 - base_rate)
        )
        significant_terms = candidates.filter(llr > math.log(10 * vocab_size)).orderBy(
            llr.desc(), "term"
        )
        return [row.term for row in significant_terms.limit(self.max_terms).collect()]


def _length_factor(num_words: int | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(num_words / _REFERENCE_WORD_COUNT, 1))


def _count_words(batch: pa.RecordBatch) -> tuple:
    """Count word occurrences by label, capped at two per document so that no single document dominates."""
    totals = {True: Counter(), False: Counter()}
    for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
        counts = Counter(fold_words(text.as_py()))
        totals[label].update(
            [*counts, *(word for word, count in counts.items() if count > 1)]
        )
    words = list(totals[True].keys() | totals[False].keys())
    return (
        words,
        [totals[True][word] for word in words],
        [totals[False][word] for word in words],
    )


def _log_ratio(observed_col: str, expected: Column) -> Column:
    """Compute one term of a binomial log-likelihood ratio (LLR)."""
    return F.when(
        F.col(observed_col) > 0,
        F.col(observed_col) * F.log(F.col(observed_col) / expected),
    ).otherwise(0)


class _TermMatches:
    """A sparse document-term matrix of the matches in labelled documents.

    ``exposure[n]`` is the length-normalized count of ``term[n]`` in document ``row[n]``.
    """

    # The strength of the prior in pseudo-observations, and the baseline raw score of a document with no matches.
    PRIOR_STRENGTH, BACKGROUND = 2.0, 0.01
    # A toxic document counts as fully explained at this raw score (a final score of 0.95).
    EXPLAINED = 3.0

    def __init__(self, sample: pa.Table, terms: list[str]):
        (batch,) = sample.combine_chunks().to_batches()
        self.row, matches = unnest(batch["matches"])
        self.term = pc.index_in(matches["term"], pa.array(terms)).to_numpy()
        self.toxic, num_words = columns_to_numpy(batch, "label", "n_words")
        self.exposure = (
            matches["count"].to_numpy() / _length_factor(num_words)[self.row]
        )

    def likeliest_weights(self, prior: np.ndarray, iterations: int = 200) -> np.ndarray:
        """Fit term weights by fixed-point iteration, modelling the score as a noisy-OR of the matches.

        Occurrences in clean documents reduce a term's weight, unless the term is needed to explain toxic ones.
        """
        clean_exposure = np.bincount(
            self.term, self.exposure * ~self.toxic[self.row], len(prior)
        )
        weights = prior
        denominator = self.PRIOR_STRENGTH + prior * clean_exposure
        for _ in range(iterations):
            raw_scores = self.BACKGROUND + np.bincount(
                self.row, self.exposure * weights[self.term], len(self.toxic)
            )
            toxic_gradient = self.toxic * np.exp(-raw_scores) / -np.expm1(-raw_scores)
            attribution = weights * np.bincount(
                self.term, self.exposure * toxic_gradient[self.row], len(prior)
            )
            # Damp the update with a geometric mean to keep overlapping terms from oscillating.
            weights = np.sqrt(
                weights * prior * (self.PRIOR_STRENGTH + attribution) / denominator
            )
        return weights

    def needed(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the terms that occur in a toxic document not already explained by stronger terms.

        Every rare word in a heavily duplicated toxic text looks toxic by its counts; only this check filters it out.
        """
        entries = np.flatnonzero(self.toxic[self.row])
        entries = entries[np.argsort(self.term[entries], kind="stable")]
        entries_by_term = np.split(
            entries, np.searchsorted(self.term[entries], np.arange(1, len(weights)))
        )
        raw_scores = np.zeros(len(self.toxic))
        is_needed = np.zeros(len(weights), bool)
        for term in np.argsort(
            -weights * list(map(len, entries_by_term)), kind="stable"
        ):
            rows = self.row[entries_by_term[term]]
            is_needed[term] = (raw_scores[rows] < self.EXPLAINED).any()
            raw_scores[rows] += (
                is_needed[term] * weights[term] * self.exposure[entries_by_term[term]]
            )
        return is_needed
