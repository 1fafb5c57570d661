"""Group co-promoted pages as connected components of the page-post graph.

Components are found with the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and a
chain of any length converges in a logarithmic number of iterations in practice. Neighbours are only
aggregated with `min`, never collected or paired, so even a post linking a third of all pages is
cheap to process.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.skew import Slicing
from pagetide.storage import materialize, scratch

POST_MARKER = "/p/"


def find_co_promoted_groups(referrals: DataFrame) -> DataFrame:
    """Return each page referred by an individual post, with its group's minimum page and size."""
    links = materialize(
        referrals.filter(
            F.col("page_id").isNotNull() & F.col("referer").contains(POST_MARKER)
        )
        .selectExpr("referer AS post", "struct(page_id, lang) AS node")
        .distinct()
    )
    # Connect each post's pages to their minimum node, which needs only one edge per page.
    min_nodes = links.groupBy("post").agg(F.min("node").alias("parent"))
    edges = Slicing(links, ["post"], ["node"]).join(links, min_nodes)
    roots = find_connected_components(edges.select("node", "parent"))
    component_sizes = roots.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    pages = (
        links.groupBy("node")
        .agg(F.count("*").alias("posts"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    root_slicing = Slicing(roots, ["root"], ["node"])
    return root_slicing.join(pages, component_sizes, "left").selectExpr(
        "node.lang",
        "node.page_id",
        "posts",
        "root.lang AS group_lang",
        "root.page_id AS group_page_id",
        "coalesce(size, 1) AS group_pages",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the component's minimum node.

    Root nodes have no row of their own in the result.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "parent"
    )
    spark = edges.sparkSession
    with ExitStack() as scratch_stack:
        persist = scratch_stack.enter_context(scratch(spark))
        directed_edges = persist(
            edges.select(*endpoints).filter("node != parent").distinct()
        )
        while not _is_star_forest(directed_edges):
            # Release the previous iteration's edges as soon as the new ones are materialized.
            with scratch_stack.pop_all():
                large_star_edges = persist(_large_star(directed_edges))
                persist = scratch_stack.enter_context(scratch(spark))
                directed_edges = persist(_small_star(large_star_edges))
        return materialize(directed_edges.withColumnRenamed("parent", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return (
        Slicing(edges, ["parent"], ["node"])
        .join(edges, min_parents, "left")
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        Slicing(edges, ["node"], ["parent"])
        .join(edges, min_parents)
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, has_parent)"
    )
    nodes = endpoints.groupBy("vertex").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
