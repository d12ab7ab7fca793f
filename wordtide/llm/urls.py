"""URL filtering with explicit allow/block rules, falling back to association rules mined from labelled URLs.

The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and the path continues
to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``, which is therefore allowed.
Each row is classified independently, regardless of its id, so classification needs no shuffle.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import map_batches, map_groups
from wordtide.llm.corpus import sanitize_text
from wordtide.llm.toxicity import THRESHOLD, english_lexicon
from wordtide.operators.joins import lookup_join
from wordtide.storage import stored

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate site categories commonly excluded from web corpora.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# An FP-tree branch: (tokens in descending frequency order, blocked URL count, clean URL count).
_Branch = tuple[Sequence[str], int, int]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    host = F.regexp_extract(sanitize_text(url), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return F.regexp_extract(sanitize_text(url), r"://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return the URL's distinct lower-cased alphabetic tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def prefixed_tokens(prefix: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    query = F.regexp_extract(sanitize_text(url), r"://[^?#]*\??([^#]*)", 1)
    parts = (
        prefixed_tokens("host:", extract_host(url)),
        prefixed_tokens("path:", extract_path(url)),
        prefixed_tokens("query:", query),
    )
    return F.array_distinct(F.concat(*parts))


@dataclass(frozen=True)
class MinedRule:
    """A block rule. Among URLs with all ``tokens``, ``support`` is the blocked count and ``confidence`` the fraction."""

    tokens: frozenset[str]
    support: int
    confidence: float


class RuleIndex:
    """An inverted index from each token to the rules that contain it."""

    def __init__(self, rules: Iterable[MinedRule] = ()):
        self.rules: list[MinedRule] = []
        self._postings: dict[str, list[int]] = defaultdict(list)
        for rule in rules:
            self.add(rule)

    def add(self, rule: MinedRule) -> None:
        for token in rule.tokens:
            self._postings[token].append(len(self.rules))
        self.rules.append(rule)

    def best_match(self, tokens: Iterable[str]) -> MinedRule | None:
        """Return the highest-confidence rule fully matched by the distinct ``tokens``. Ties go to the first added."""
        hits = Counter(
            rule_id for token in tokens for rule_id in self._postings.get(token, ())
        )
        matches = (
            self.rules[rule_id]
            for rule_id in sorted(hits)
            if hits[rule_id] == len(self.rules[rule_id].tokens)
        )
        return max(matches, key=lambda rule: rule.confidence, default=None)


@dataclass(frozen=True)
class RuleMiner:
    """Uses FP-growth to mine URL token itemsets that predict a block.

    A rule must reach ``min_confidence``, and its support must be at least ``min_count`` blocked URLs and at least
    ``min_support`` of all URLs. Every token of every URL is counted, and the search prunes only itemsets that cannot
    improve on a more general rule. Exceeding ``max_rules`` is an error, since every task holds the model in memory.
    """

    min_support: float = 0.001
    min_count: int = 3
    min_confidence: float = 0.9
    max_rules: int = 100_000

    def mine(self, labelled_urls: DataFrame) -> list[MinedRule]:
        """Mine rules from ``url`` and ``blocked``, dropping any that do not exceed a more general rule's confidence.

        Rows with nulls are dropped. URLs are deduplicated and count as blocked if any of their rows is blocked.
        """
        urls = labelled_urls.select("url", F.col("blocked").cast("boolean")).dropna()
        urls = stored(urls.groupBy("url").agg(F.max("blocked").alias("blocked")))
        url_count = urls.count()
        support_threshold = max(self.min_count, self.min_support * url_count)
        schema = "tokens array<string>, support long, confidence double"
        rules = stored(
            map_groups(
                self._branches(urls, support_threshold),
                ["tree"],
                partial(self._mine_trees, support_threshold),
                schema,
            )
        )
        pruned_rules = stored(_prune_redundant_rules(rules))
        if (count := pruned_rules.count()) > self.max_rules:
            raise ValueError(
                f"{count} rules are needed, but max_rules is {self.max_rules}"
            )
        sorted_rules = sorted(
            pruned_rules.collect(),
            key=lambda rule: (len(rule.tokens), -rule.support, rule.tokens),
        )
        return [
            MinedRule(frozenset(tokens), support, confidence)
            for tokens, support, confidence in sorted_rules
        ]

    def _branches(self, urls: DataFrame, support_threshold: float) -> DataFrame:
        """Build each token's conditional pattern base, excluding tokens below the blocked-URL support threshold."""
        token = F.explode(tokenize_url(F.col("url"))).alias("token")
        tokens = urls.select(F.xxhash64("url").alias("id"), "blocked", token)
        count_exprs = F.count_if("blocked").alias("support"), F.count_if(
            ~F.col("blocked")
        ).alias("clean")
        counts = tokens.groupBy("token").agg(*count_exprs)
        frequent = counts.filter(F.col("support") >= support_threshold).select(
            "token", F.expr("support + clean AS count")
        )
        ranked_tokens = F.sort_array(
            F.collect_list(F.struct("count", "token")), asc=False
        )["token"]
        baskets = (
            lookup_join(tokens, frequent, ["token"])
            .groupBy("id", "blocked")
            .agg(ranked_tokens.alias("items"))
        )
        exploded = baskets.select(
            "items", "blocked", F.posexplode("items").alias("place", "token")
        )
        branches = exploded.groupBy(
            "token", F.slice("items", 1, F.col("place")).alias("above")
        ).agg(*count_exprs)
        return branches.withColumn("tree", F.xxhash64("token"))

    def _mine_trees(self, support_threshold: float, batch: pa.RecordBatch) -> list:
        trees = defaultdict(list)
        for row in batch.to_pylist():
            trees[row["token"]].append((row["above"], row["support"], row["clean"]))
        rules = [
            rule
            for token, tree in trees.items()
            for rule in self._grow([token], tree, support_threshold, 0.0)
        ]
        return [[rule[column] for rule in rules] for column in range(3)]

    def _grow(
        self,
        tokens: list[str],
        tree: list[_Branch],
        support_threshold: float,
        best_confidence: float,
    ) -> Iterator[tuple]:
        """Recursively yield strong rules that contain ``tokens`` and exceed a more general rule's ``best_confidence``."""
        support, clean_count = (
            sum(branch[column] for branch in tree) for column in (1, 2)
        )
        confidence = support / (support + clean_count)
        if confidence >= self.min_confidence and confidence > best_confidence:
            best_confidence = confidence
            yield sorted(tokens), support, confidence

        blocked_by_token = Counter()
        clean_by_token = Counter()
        for prefix, blocked, allowed in tree:
            for token in prefix:
                blocked_by_token[token] += blocked
                clean_by_token[token] += allowed
        # A token that excludes no clean URL cannot raise the confidence of this rule or any extension of it.
        candidates = {
            token
            for token in blocked_by_token
            if blocked_by_token[token] >= support_threshold
            and clean_by_token[token] < clean_count
        }
        merged = defaultdict(lambda: [0, 0])
        for prefix, blocked, allowed in tree:
            counts = merged[tuple(token for token in prefix if token in candidates)]
            counts[0] += blocked
            counts[1] += allowed
        # Clean URLs containing all candidate tokens match every extension, which bounds its confidence.
        upper_bound = support / (
            support
            + sum(
                counts[1]
                for prefix, counts in merged.items()
                if len(prefix) == len(candidates)
            )
        )
        if upper_bound >= self.min_confidence and upper_bound > best_confidence:
            for token in candidates:
                subtree = [
                    (prefix[: prefix.index(token)], *counts)
                    for prefix, counts in merged.items()
                    if token in prefix
                ]
                yield from self._grow(
                    [*tokens, token], subtree, support_threshold, best_confidence
                )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every rule on a proper subset of their tokens. Tokens must be sorted."""

    def extend_subsets(subsets: Column, token: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda subset: F.array_append(subset, token))
        )

    subsets = F.aggregate(
        "tokens", F.array(F.array()).cast("array<array<string>>"), extend_subsets
    )
    proper_subsets = rules.select(
        "tokens", "confidence", F.explode(subsets).alias("part")
    ).filter("size(part) < size(tokens)")
    general_rules = rules.select(
        F.col("tokens").alias("part"), F.col("confidence").alias("general")
    )
    redundant = (
        proper_subsets.join(general_rules, "part")
        .filter("general >= confidence")
        .select("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def generate_weak_labels(
    pages: DataFrame, host_keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a page is ``blocked`` if it is toxic or a host token is in ``host_keywords``."""
    has_blocked_keyword = F.arrays_overlap(
        tokenize_url(F.col("url")), F.lit([f"host:{word}" for word in host_keywords])
    )
    is_toxic = english_lexicon().score_of(F.col("html")) >= THRESHOLD
    return pages.select("url", (has_blocked_keyword | is_toxic).alias("blocked"))


class ListedRules:
    """Rules such as ``example.com/en/``, each with its verdict, indexed by host so that the list can be long.

    A rule fits its host and all subdomains if the path starts with its own. The longest one wins, and of equally
    long ones that with the longer host.
    """

    def __init__(self, verdicts: Mapping[str, str]):
        if not {ALLOW, BLOCK} >= set(verdicts.values()):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
        self.verdicts = dict(verdicts)
        self._by_host: dict[str, list[tuple[str, str]]] = defaultdict(list)
        for rule in verdicts:
            host, slash, path = rule.partition("/")
            self._by_host[host.translate(_LOWER_CASE)].append((slash + path, rule))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=1
        )

    def longest_fit(self, host: str, path: str) -> str | None:
        labels = host.rsplit(".", self._most_labels)[-self._most_labels :]
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            entry for domain in domains for entry in self._by_host.get(domain, ())
        )
        return max(
            (rule for prefix, rule in candidates if path.startswith(prefix)),
            key=len,
            default=None,
        )


class UrlFilter:
    """Applies ``listed`` rules, then ``mined`` block rules, and allows all other URLs. Each task holds every rule."""

    def __init__(self, listed: Mapping[str, str], mined: Iterable[MinedRule] = ()):
        self.listed = ListedRules(listed)
        self.mined = RuleIndex(mined)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, matching listed ``rule`` and ``verdict``.

        ``mined_rule`` contains the tokens of the mined rule that determined the verdict, if any.
        """
        url = F.col("url")
        parsed = pages.select(
            F.col("page_id").cast("long"),
            extract_host(url),
            extract_path(url),
            tokenize_url(url),
        )
        schema = "page_id long, host string, path string, rule string, verdict string, mined_rule string"
        return map_batches(
            parsed.toDF("page_id", "host", "path", "tokens"), self._judge_batch, schema
        )

    def _judge_batch(self, batch: pa.RecordBatch) -> list:
        decisions = map(
            self._decide,
            *(batch[name].to_pylist() for name in ("host", "path", "tokens")),
        )
        return [
            batch["page_id"],
            batch["host"],
            batch["path"],
            *zip(*decisions, strict=True),
        ]

    def _decide(
        self, host: str, path: str, tokens: list[str]
    ) -> tuple[str | None, str, str | None]:
        if rule := self.listed.longest_fit(host, path):
            return rule, self.listed.verdicts[rule], None
        if mined_rule := self.mined.best_match(tokens):
            return None, BLOCK, " ".join(sorted(mined_rule.tokens))
        return None, ALLOW, None
