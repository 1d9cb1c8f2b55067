"""URL filtering by allow/block rules, falling back to link-based host reputation when no rule matches.

Trust propagates along links from allowed hosts (Gyöngyi et al., 2004). Distrust propagates backwards from
blocked hosts (Krishnan and Raj, 2006), so a host is penalised for its outbound links, not its inbound links.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal, rows_of
from creditloom.llm.corpus import ascii_lower, matches, record
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
HOST_EXPR = ascii_lower(
    f"regexp_extract(coalesce(url, ''), {HOST_AND_PATH_PATTERN}, 1)"
)
PATH_EXPR = f"regexp_extract(coalesce(url, ''), {HOST_AND_PATH_PATTERN}, 2)"
HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

EDGES_PER_PART = 100_000
STEPS_PER_CHECKPOINT = 5


class UrlRule(NamedTuple):
    """An `allow` or `block` rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_distrust: float = 0.2,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url, html) as allowed or blocked, including duplicate rows and null ids.

    Returns page_id, host, path, rule, verdict, and the host's trust and distrust. The longest matching rule
    applies, and `block` wins ties. If no rule matches, a page is blocked when its host's distrust exceeds both
    `max_distrust` and its trust. A host's seed weights are the fractions of its pages that the rules allow and block.

    A URL that is null or lacks `://` has an empty host and path and no reputation, and is allowed. A null
    `html` has no links. Other columns are ignored.
    """
    parsed_urls = pages.select("page_id", *columns(host=HOST_EXPR, path=PATH_EXPR))
    urls = materialize(parsed_urls.selectExpr("*", f"{_best_rule_expr(rules)} AS fit"))
    seed_weights = columns(
        trust="avg(int(fit.verdict <=> 'allow'))",
        distrust="avg(int(fit.verdict <=> 'block'))",
    )
    seeds = urls.filter("host <> ''").groupBy("host").agg(*seed_weights)
    scored_urls = lookup_join(
        urls,
        compute_host_reputation(build_host_edges(pages), seeds, damping, steps),
        "host",
    )
    reputation_verdict = f"IF(distrust > greatest(trust, {literal(float(max_distrust))}), 'block', 'allow')"
    return scored_urls.fillna(0.0, ["trust", "distrust"]).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, {reputation_verdict}) AS verdict",
        "trust",
        "distrust",
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (source, target) edges of the host graph, excluding self-loops.

    A host has an edge to every host that one of its pages links to. A subdomain and its parent domain are
    connected in both directions, so a host with no inbound links still shares its site's reputation.
    """
    raw_links = pages.selectExpr(
        f"{HOST_EXPR} AS source",
        f"explode_outer({matches('html', HREF_HOST_PATTERN, 1)}) AS target",
    )
    links = materialize(
        raw_links.filter("source <> ''")
        .withColumn("target", F.expr(ascii_lower("target")))
        .distinct()
    )
    parent_domain = (
        f"regexp_extract(source, {literal(r'^[^.]+\.(.+\.[^.0-9][^.]*)$')}, 1)"
    )
    parent_edges = (
        links.select("source")
        .distinct()
        .selectExpr("source", f"{parent_domain} AS target")
        .filter("target <> ''")
    )
    return (
        links.filter("source <> target")
        .union(parent_edges)
        .union(parent_edges.select("target", "source"))
        .distinct()
    )


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return host, trust and distrust, using personalised PageRank over `edges` (source, target) and their reverse.

    `seeds` (host, trust, distrust) provides the restart weights. Each score is normalised to sum to its total
    seed weight, so it is measured in seed hosts and thresholds are independent of graph size.
    """

    def node_expr(kind: str, host_col: str) -> str:
        return record(kind=literal(kind), host=host_col)

    directions = {"trust": ("source", "target"), "distrust": ("target", "source")}
    edges_expr = rows_of(
        {"node": node_expr(kind, src), "next": node_expr(kind, dst)}
        for kind, (src, dst) in directions.items()
    )
    seeds_expr = rows_of(
        {"node": node_expr(kind, "host"), "seed": f"double({kind})"}
        for kind in directions
    )
    ranks = _run_personalized_pagerank(
        materialize(edges.selectExpr(edges_expr)),
        seeds.selectExpr(seeds_expr).filter("seed > 0"),
        damping,
        steps,
    )

    # Random walks restart at dangling nodes, which scales all scores of the same kind by a constant factor.
    scale_factors = dict(
        ranks.groupBy("node.kind")
        .agg(F.expr("coalesce(try_divide(sum(seed), sum(score)), 0)"))
        .collect()
    )
    score_exprs = {
        kind: f"round(sum(IF(node.kind = '{kind}', score, 0)) * {literal(scale_factors.get(kind, 0.0))}, 9)"
        for kind in directions
    }
    return ranks.groupBy(F.col("node.host").alias("host")).agg(*columns(score_exprs))


def _run_personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Return node, seed and score, where score is the seed plus damped contributions from seeds up to `steps` hops away.

    To limit skew, the edges of a high-degree node are salted into parts of about EDGES_PER_PART edges,
    and its score is replicated to each part.
    """
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
    n_parts_expr = f"ceil(degree / {EDGES_PER_PART})"
    salt_expr = f"pmod(xxhash64(next), {n_parts_expr}) AS part"
    salted_edges = materialize(
        lookup_join(edges, degrees, "node").selectExpr("node", "next", salt_expr)
    )

    def sum_by_node(left: DataFrame, right: DataFrame) -> DataFrame:
        totals = columns(
            {name: f"coalesce(sum({name}), 0)" for name in ("degree", "seed", "score")}
        )
        return (
            left.unionByName(right, allowMissingColumns=True)
            .groupBy("node")
            .agg(*totals)
        )

    scores = initial_scores = materialize(
        sum_by_node(degrees, seeds.selectExpr("*", "seed AS score"))
    )
    for step in range(1, steps + 1):
        contributions = scores.filter("degree > 0 AND score > 0").selectExpr(
            "node",
            f"{literal(float(damping))} * score / degree AS score",
            f"explode(sequence(0, {n_parts_expr} - 1)) AS part",
        )
        scores = sum_by_node(
            initial_scores,
            salted_edges.join(contributions, ["node", "part"]).selectExpr(
                "next AS node", "score"
            ),
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores)
    return scores


def _best_rule_expr(rules: Sequence[UrlRule]) -> str:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    cases = ["WHEN false THEN CAST(NULL AS struct<rule: string, verdict: string>)"]
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow", rule),
    )
    for verdict, host, path in rules_by_priority:
        condition = f"endswith('.' || host, {literal('.' + host)}) AND startswith(path, {literal(path)})"
        cases.append(
            f"WHEN {condition} THEN {record(rule=literal(host + path), verdict=literal(verdict))}"
        )
    return f"CASE {' '.join(cases)} END"
