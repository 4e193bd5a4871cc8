"""Allowing and blocking urls by written rules and by what their hosts' path templates show."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import store

# A path segment that names an item wherever it stands: it holds a digit, or is too long to be a section.
VARIABLE = r"^(.*[0-9].*|.{25,})$"
# A node with more different children than this has items below it, besides the sections that
# hold at least this fraction (one in so many) of its urls.
WIDE = 20
# Segments told apart; the rest of a deeper path counts as one more.
LEVELS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` text) that covers the url, else null.

    A rule covers its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        under = (host == domain) | host.endswith("." + domain)
        found = F.when(under & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def with_templates(rows: DataFrame) -> DataFrame:
    """``rows`` (with host and path) and their ``template``: the path with its item segments replaced by ``*``.

    The host's tree is walked from the top.  Below a node with more than ``WIDE`` different
    children, all but its large sections become one ``*`` child, whose own children are
    then counted together.  Only wide nodes travel to the rows, with at most ``WIDE`` sections each.
    """
    segments = F.split(F.rtrim(F.col("path"), F.lit("/")), "/", LEVELS + 2)
    rows = rows.withColumn("steps", F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit("*")).otherwise(s)))
    depth = rows.agg(F.max(F.size("steps"))).first()[0] or 0
    for level in range(1, depth):
        node, child = F.array_join(F.slice("steps", 1, level), "/"), F.get("steps", F.lit(level))
        rows = rows.withColumns({"node": node, "child": child})
        children = rows.where("child <> '*'").groupBy("host", "node", "child").agg(F.count("*").alias("n"))
        nodes = children.groupBy("host", "node").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where(F.col("kinds") > WIDE)
        section = F.when(F.col("n") * WIDE >= F.col("total"), F.col("child"))
        wide = store(children.join(nodes, ["host", "node"]).groupBy("host", "node").agg(F.collect_set(section).alias("sections")), "wide-nodes")
        if wide.isEmpty():
            continue
        rows = rows.join(wide, ["host", "node"], "left")
        item = F.col("sections").isNotNull() & F.col("child").isNotNull() & ~F.array_contains("sections", F.col("child"))
        merged = F.concat(F.slice("steps", 1, level), F.array(F.lit("*")), F.slice("steps", level + 2, LEVELS + 2))
        rows = rows.withColumn("steps", F.when(item, merged).otherwise(F.col("steps"))).drop("sections")
    return rows.withColumn("template", F.array_join("steps", "/")).drop("steps", "node", "child")


def merged_leaves(leaves: DataFrame, smoothing: float) -> DataFrame:
    """The labelled ``leaves`` (host, template, n, bad) with the labels and blocked share of the branch each belongs to.

    A leaf is merged into the node above it while their blocked shares differ by no more
    than two standard errors, and so on upwards.  The share of what it has become is
    smoothed towards that of the first node that differs.
    """
    above = leaves.select("host", "template", "n", "bad", F.inline(branches_above("template")))
    nodes = above.groupBy("host", "node").agg(F.sum("n").alias("node_n"), F.sum("bad").alias("node_bad"))
    way = F.sort_array(F.collect_list(F.struct("depth", "node_n", "node_bad")), asc=False).alias("way")
    climbed = above.join(nodes, ["host", "node"]).groupBy("host", "template", "n", "bad").agg(way)

    def climb(at: Column, node: Column) -> Column:
        pooled = node["node_bad"] / node["node_n"]
        error = F.sqrt((pooled * (1 - pooled) + F.lit(0.25) / node["node_n"]) / at["n"])
        alike = F.abs(at["bad"] / at["n"] - pooled) <= 2 * error
        joined = F.struct(node["node_n"].alias("n"), node["node_bad"].alias("bad"), pooled.alias("prior"), F.lit(True).alias("going"))
        stopped = F.struct(at["n"].alias("n"), at["bad"].alias("bad"), pooled.alias("prior"), F.lit(False).alias("going"))
        return F.when(~at["going"], at).when(alike, joined).otherwise(stopped)

    start = F.struct(F.col("n"), F.col("bad"), (F.col("bad") / F.col("n")).alias("prior"), F.lit(True).alias("going"))
    end = climbed.select("host", "template", F.aggregate("way", start, climb).alias("end"))
    share = (F.col("end.bad") + smoothing * F.col("end.prior")) / (F.col("end.n") + smoothing)
    return end.select("host", "template", F.col("end.n").alias("labelled"), share.alias("share"))


def branches_above(template: str) -> Column:
    """All nodes on the way from the host to a template, itself included: depth, node and the next segment.

    The next segment is null at the template itself.
    """
    steps = F.split(template, "/")
    node = lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(steps, 1, i), "/").alias("node"), F.get(steps, i).alias("child"))
    return F.transform(F.sequence(F.lit(1), F.size(steps)), node)


def branch_verdicts(leaves: DataFrame, min_labelled: int, smoothing: float, block_from: float) -> DataFrame:
    """What the labelled ``leaves`` (host, template, n, bad) below a node say of its other urls: host, node, learned.

    One blocked section must not condemn a clean host, so the labels have to suffice without
    the node's largest section too: at least ``min_labelled`` of them, and a blocked share,
    smoothed towards one half, of ``block_from``.  Items are many pages and no section.
    Nodes with fewer labels have no verdict.
    """
    children = leaves.select("host", "n", "bad", F.inline(branches_above("template"))).groupBy("host", "node", "child").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    section = F.when(F.col("child").isNull() | (F.col("child") != "*"), F.struct("n", "bad"))
    nodes = children.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.max(section).alias("top"))
    share = lambda bad, n: (bad + smoothing / 2) / (n + smoothing)
    rest_n, rest_bad = F.col("n") - F.coalesce("top.n", F.lit(0)), F.col("bad") - F.coalesce("top.bad", F.lit(0))
    weakest = F.least(share(F.col("bad"), F.col("n")), share(rest_bad, rest_n))
    return nodes.where(rest_n >= min_labelled).select("host", "node", F.when(weakest >= block_from, "block").otherwise("allow").alias("learned"))


def filter_urls(
    df: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    min_labelled: int = 5,
    smoothing: float = 2.0,
    block_from: float = 0.8,
) -> DataFrame:
    """One row per input row: ``id_col``, host, path, rule, template and verdict (allow or block).

    ``rules`` maps ``host/path`` to allow or block, and the longest fitting rule decides.  The
    urls that rules decide also label the path templates of their host (``with_templates``).
    Each template is a leaf of the host's tree, merged upwards into branches of a similar
    blocked share (``merged_leaves``).  With at least
    ``min_labelled`` labelled urls it judges the urls of its template that no rule fits: they
    are blocked from a share of ``block_from``.  Other urls without a rule are judged by the
    nearest branch above them, at last the whole host, that ``branch_verdicts`` has a verdict
    for.  Without such evidence a url is allowed, as are null urls and urls without ``://``.
    An empty table gives no rows.
    """
    rows = df.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    rows = with_templates(rows.withColumn("decided", decided))

    leaves = rows.where("decided is not null").groupBy("host", "template").agg(F.count("*").alias("n"), F.count_if(F.col("decided") == "block").alias("bad"))
    learned = F.when(F.col("share") >= block_from, "block").otherwise("allow").alias("learned")
    own = merged_leaves(leaves, smoothing).where(F.col("labelled") >= min_labelled)
    own = own.select("host", "template", F.lit(None).cast("int").alias("depth"), learned)

    above = rows.where("decided is null").select("host", "template").distinct().select("host", "template", F.inline(branches_above("template")))
    above = above.join(branch_verdicts(leaves, min_labelled, smoothing, block_from), ["host", "node"])
    # A template's own verdict comes before that of any branch.
    nearest = F.max_by("learned", F.coalesce("depth", F.lit(1 << 30))).alias("learned")
    found = own.union(above.select("host", "template", "depth", "learned")).groupBy("host", "template").agg(nearest)

    judged = rows.join(found.where("learned = 'block'"), ["host", "template"], "left")
    verdict = F.coalesce("decided", "learned", F.lit("allow")).alias("verdict")
    return judged.select(id_col, "host", "path", "rule", "template", verdict)
