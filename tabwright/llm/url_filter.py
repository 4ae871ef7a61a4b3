"""Classify URLs using hand-written site rules, falling back to association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens that frequently co-occur with a verdict. Itemsets that meet the support and
confidence thresholds and outperform all their subsets become rules. An inverted index from tokens to rules limits
each URL to the rules it could match.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tabwright.functions.expressions import ColumnOrName, as_column, literal
from tabwright.llm.batches import readable_text
from tabwright.runtime import broadcast_model, collect_bounded, create_local_df
from tabwright.sources.storage import Workspace, checkpoint_as_table

ALLOW, BLOCK = "allow", "block"

# Rules are broadcast to every executor, so their count is limited. The count depends on the support threshold and
# URL length, not on the number of URLs.
MAX_RULES = 1_000_000

# FP-growth enumerates frequent itemsets of any length and would never finish on a long, heavily duplicated URL.
# For examples with more frequent tokens than this, rules are extended one token at a time, with the same result.
FP_GROWTH_TOKENS = 12

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(readable_text(url), _URL_PARTS, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if absent."""
    return regexp_extract(readable_text(url), _URL_PARTS, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize(prefix: str, group: int) -> Column:
        text = lower(regexp_extract(readable_text(url), _URL_PARTS, group))
        return transform(
            regexp_extract_all(text, lit(r"\p{L}+"), 0),
            lambda word: concat(lit(prefix), word),
        )

    return array_distinct(
        concat(tokenize("host:", 1), tokenize("path:", 2), tokenize("query:", 3))
    )


@dataclass(frozen=True)
class SiteRule:
    """A verdict for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _frequent_tokens(examples: DataFrame, min_count: int) -> list[str]:
    """Return the sorted tokens that occur in at least ``min_count`` examples."""
    counts = examples.select(explode("tokens").alias("token")).groupBy("token").count()
    rows = collect_bounded(
        counts.filter(col("count") >= min_count),
        MAX_RULES,
        "frequent URL tokens; raise min_support",
    )
    return sorted(row.token for row in rows)


def _frequent_itemsets(examples: DataFrame, min_count: int, max_len: int) -> DataFrame:
    """Run FP-growth to find sorted token itemsets that co-occur with a verdict in at least ``min_count`` examples."""
    items = examples.select(array_append("tokens", col("verdict")).alias("items"))
    frequent = (
        FPGrowth(minSupport=(min_count - 0.5) / max(examples.count(), min_count))
        .fit(items)
        .freqItemsets
    )
    antecedent = sort_array(array_except("items", lit([ALLOW, BLOCK])))
    has_verdict = F.size(antecedent) < F.size("items")
    return frequent.filter(has_verdict & F.size(antecedent).between(1, max_len)).select(
        antecedent.alias("combination")
    )


def _match_examples(
    candidates: DataFrame, examples: DataFrame, work: Workspace
) -> DataFrame:
    """Join each ``combination`` to the ``tokens``, ``verdict`` and ``count`` of the distinct examples containing it."""
    postings = work.store(
        candidates.distinct().withColumn("token", col("combination")[0])
    )
    example_tokens = (
        examples.groupBy("tokens", "verdict")
        .count()
        .withColumn("token", explode("tokens"))
    )
    has_all_tokens = forall(
        "combination", lambda token: array_contains("tokens", token)
    )
    return example_tokens.join(postings, "token").filter(has_all_tokens)


def _evaluate_rules(
    candidates: DataFrame, examples: DataFrame, min_count: int, work: Workspace
) -> DataFrame:
    """Evaluate candidate rules and keep those with at least ``min_count`` hits.

    Among the examples containing a rule's tokens, ``hits`` counts those with its verdict and ``misses`` the rest.
    """
    matches = _match_examples(candidates, examples, work)
    counts = matches.groupBy(col("combination").alias("tokens"), "verdict").agg(
        F.sum("count").alias("hits")
    )
    misses = F.sum("hits").over(Window.partitionBy("tokens")) - col("hits")
    return counts.withColumn("misses", misses).filter(col("hits") >= min_count)


def _prune_redundant_rules(rules: DataFrame, score: Column, max_len: int) -> DataFrame:
    """Drop rules for which a proper subset of the tokens gives the same verdict with an equal or higher ``score``."""
    indices = [
        subset
        for size in range(max_len)
        for subset in combinations(range(max_len), size)
    ]
    tokens = col("tokens")
    subsets = transform(
        literal(indices, "array<array<int>>"),
        lambda idx: transform(idx, lambda i: get(tokens, i)),
    )
    subrules = rules.select(tokens.alias("part"), "verdict", score.alias("reached"))
    rule_pairs = rules.withColumn("part", explode(subsets)).join(
        subrules, ["part", "verdict"]
    )
    redundant = rule_pairs.filter((col("part") != tokens) & (col("reached") >= score))
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _extend_rules(
    rules: DataFrame, size: int, examples: DataFrame, min_count: int, work: Workspace
) -> DataFrame:
    """Extend rules of ``size`` tokens by one later-sorting token, keeping itemsets with at least ``min_count`` hits.

    A token that does not reduce a rule's misses cannot reduce them in any longer rule, so such rules are not
    extended. This avoids a combinatorial explosion over the tokens of a long, heavily duplicated URL.
    """
    extendable = _prune_redundant_rules(rules, -col("misses"), size).filter(
        F.size("tokens") == size
    )
    matches = _match_examples(
        extendable.selectExpr("tokens AS combination"), examples, work
    )
    next_tokens = F.filter(
        "tokens", lambda token: token > element_at("combination", -1)
    )
    extended = matches.withColumn("next", explode(next_tokens))
    counts = extended.groupBy("combination", "next", "verdict").agg(
        F.sum("count").alias("hits")
    )
    return counts.filter(col("hits") >= min_count).selectExpr(
        "array_append(combination, next) AS combination"
    )


def _frequent_rules(
    examples: DataFrame, min_count: int, max_len: int, work: Workspace
) -> DataFrame:
    """Return evaluated rules, including all with at least ``min_count`` hits and fewer misses than every subrule.

    Such a rule has either more than ``slack`` hits in the long examples or at least ``min_count - slack`` hits in
    the short ones.
    """
    tokens = _frequent_tokens(examples, min_count)
    examples = work.store(
        examples.withColumn(
            "tokens", array_intersect(literal(tokens, "array<string>"), "tokens")
        )
    )
    is_long = F.size("tokens") > FP_GROWTH_TOKENS
    num_long = examples.filter(is_long).count()
    slack = min(num_long, min_count // 2)
    singletons = create_local_df(
        examples.sparkSession,
        [([token],) for token in tokens],
        "combination array<string>",
    )
    candidates = _frequent_itemsets(
        examples.filter(~is_long), min_count - slack, max_len
    ).union(singletons)
    rules = work.store(_evaluate_rules(candidates, examples, min_count, work))
    if num_long > slack:
        for size in range(1, max_len):
            candidates = _extend_rules(
                rules, size, examples.filter(is_long), slack + 1, work
            )
            rules = work.store(
                rules.union(
                    _evaluate_rules(candidates, examples, min_count, work)
                ).distinct()
            )
    return rules


def mine_url_rules(
    labelled: DataFrame,
    url_col: str = "url",
    verdict_col: str = "verdict",
    min_support: float = 0.005,
    min_examples: int = 10,
    min_confidence: float = 0.75,
    max_rule_length: int = 3,
) -> DataFrame:
    """Mine association rules ``(tokens, verdict, confidence, support)`` from URLs labelled ``allow`` or ``block``.

    A rule's tokens must co-occur with its verdict in at least a ``min_support`` fraction of the examples, and at
    least ``min_examples`` times. Every such rule that meets ``min_confidence`` and has higher confidence than its
    subrules is found, regardless of URL length.

    Rows with a null or unrecognized verdict are ignored, null URLs have no tokens, and duplicate rows are counted
    separately. The result is empty if there are no examples.
    """
    verdict = as_column(verdict_col)
    valid_rows = labelled.filter(verdict.isin(ALLOW, BLOCK))
    with Workspace(labelled.sparkSession) as work:
        examples = work.store(
            valid_rows.select(
                url_tokens(url_col).alias("tokens"), verdict.alias("verdict")
            )
        )
        total = max(examples.count(), 1)
        frequent = _frequent_rules(
            examples,
            max(int(min_support * total), min_examples, 1),
            max_rule_length,
            work,
        )
        rules = frequent.selectExpr(
            "tokens",
            "verdict",
            "hits / (hits + misses) AS confidence",
            f"hits / {total} AS support",
        )
        strong_rules = rules.filter(
            (col("support") >= min_support) & (col("confidence") >= min_confidence)
        )
        return checkpoint_as_table(
            _prune_redundant_rules(strong_rules, col("confidence"), max_rule_length)
        )


class MinedRule(NamedTuple):
    """A row of the DataFrame returned by ``mine_url_rules``."""

    tokens: Sequence[str]
    verdict: str
    confidence: float
    support: float


class RuleIndex:
    """An inverted index of mined rules in priority order, each keyed by its token that occurs in the fewest rules."""

    def __init__(self, rules: Iterable[MinedRule]) -> None:
        self.rules = sorted(
            rules,
            key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule),
        )
        token_counts = Counter(token for rule in self.rules for token in rule.tokens)
        self._postings = defaultdict(list)
        for rank, rule in enumerate(self.rules):
            self._postings[min(rule.tokens, key=token_counts.get)].append(
                (rank, frozenset(rule.tokens))
            )

    def best(self, tokens: Iterable[str]) -> MinedRule | None:
        """Return the best rule whose tokens are a subset of ``tokens``, or ``None`` if no rule matches.

        Rules are ranked by highest confidence, then highest support, then fewest tokens.
        """
        tokens, best_rank = set(tokens), len(self.rules)
        for token in tokens:
            for rank, rule_tokens in self._postings.get(token, ()):
                if rank >= best_rank or rule_tokens <= tokens:
                    best_rank = min(best_rank, rank)
                    break
        return self.rules[best_rank] if best_rank < len(self.rules) else None


def _best_mined_rule(rules: DataFrame, url: ColumnOrName) -> Column:
    rows = collect_bounded(
        rules.select(*MinedRule._fields), MAX_RULES, "URL rules; raise min_support"
    )
    index = broadcast_model(rules.sparkSession, RuleIndex(map(MinedRule._make, rows)))

    @arrow_udf("name string, verdict string")
    def match_rules(token_lists: pa.Array) -> pa.Array:
        best_rules = map(index.value.best, token_lists.to_pylist())
        result_type = pa.struct({"name": pa.string(), "verdict": pa.string()})
        return pa.array(
            [rule and (" ".join(rule.tokens), rule.verdict) for rule in best_rules],
            result_type,
        )

    return match_rules(url_tokens(url))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching site ``rule`` and ``mined_rule``, and the resulting ``verdict``.

    The longest matching site rule takes precedence, with ties broken by list order. The fallback is the best mined
    rule according to ``RuleIndex.best``, then ``default``. A URL that is null or lacks ``://`` has an empty host and
    path and matches no rule. Long URLs are not truncated. Rows, including duplicates, are processed independently
    without a shuffle. Existing columns with the output names are overwritten.
    """
    host = url_host(url_col)
    path = url_path(url_col)
    mined = _best_mined_rule(mined_rules, url_col)
    site_matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    site = coalesce(
        *site_matches, lit(None).cast("struct<name string, verdict string>")
    )
    verdict = coalesce(site["verdict"], mined["verdict"], lit(default))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": site["name"],
            "mined_rule": mined["name"],
            "verdict": verdict,
        }
    )
