"""Convert reply trees to formatted conversations using only built-in Spark functions.

Ancestors are found by pointer jumping: each self-join doubles the distance covered, so depth d
takes log d joins. Replaying the jumps in reverse lists the messages on each selected path. These
joins carry no text and never group by tree. Texts are shuffled once, for the final concatenation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.llm.chat_template import TURN_END, escape, turn_header
from vergence.llm.tasks import broadcast_if_small, join_skewed
from vergence.operators.totals import union_by_name
from vergence.session import checkpointed, get_shuffle_partitions

# Trees with more messages than this have their unselected branches pruned before formatting.
LARGE_TREE_THRESHOLD = 10_000


def _node_key(id_column: str) -> Column:
    """Build a message's join key. Using a struct makes the join null-safe."""
    return F.struct("conv_id", F.col(id_column).alias("message_id"))


def reply_chains(turns: DataFrame) -> DataFrame:
    """Build ``replies`` for linear chat logs, where each ``message_id`` replies to the previous one.

    Null ids sort last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.col("message_id").asc_nulls_last()
    )
    return (
        turns.select("conv_id", "message_id")
        .distinct()
        .withColumns(
            {"parent_id": F.lag("message_id").over(turn_window), "score": F.lit(0.0)}
        )
    )


def _build_nodes(replies: DataFrame) -> DataFrame:
    """Return a row per message with its parent in ``above``. A missing parent is a depth-0 root."""
    parent = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))
    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0))
    message_row = {
        "node": _node_key("message_id"),
        "above": parent,
        "depth": 1,
        "total": score,
    }
    parent_row = {"node": parent, "above": None, "depth": 0, "total": None}
    return (
        replies.select(explode_rows([message_row, parent_row]))
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            (F.min("depth") == 1).alias("is_leaf"),
            F.min("above").alias("above"),
            F.max("depth").cast("long").alias("depth"),
            F.zeroifnull(F.max("total")).alias("total"),
        )
    )


def _traverse_ancestors(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted node's ``depth`` and ``total`` score, and the 1, 2, 4... step jump tables."""
    reached_root = F.col("above").isNull()
    resolved = []
    jumps = []
    prev_n_pending = None
    while True:
        nodes = checkpointed(nodes)
        resolved.append(nodes.where(reached_root))
        pending = nodes.where(~reached_root)
        n_pending = pending.count()
        # Each jump resolves a node while any can reach a root. The rest are in or under cycles.
        if n_pending in (0, prev_n_pending):
            return union_by_name(*resolved), jumps
        jumps.append(broadcast_if_small(pending.select("node", "above"), n_pending))
        ancestors = (
            union_by_name(*resolved, pending)
            .coalesce(get_shuffle_partitions(nodes.sparkSession))
            .select(
                F.col("node").alias("above"),
                F.struct("above", "depth", "total").alias("top"),
            )
        )
        nodes = join_skewed(
            broadcast_if_small(pending, n_pending), ancestors, "above"
        ).select(
            "node",
            "is_leaf",
            "top.above",
            *[
                (F.col(name) + F.col("top")[name]).alias(name)
                for name in ("depth", "total")
            ],
        )
        prev_n_pending = n_pending


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each conversation.

    One row per path and message: ``node``, ``back`` (its distance from the leaf), and ``branch``
    with the path's ``rank``, ``leaf_id`` and ``score``.
    """
    resolved, jumps = _traverse_ancestors(_build_nodes(replies))
    leaves = resolved.where("is_leaf").select(
        "node", "node.*", "depth", (F.col("total") / F.col("depth")).alias("score")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "node"
    )
    branch = F.struct("rank", F.col("message_id").alias("leaf_id"), "score").alias(
        "branch"
    )
    path_nodes = (
        leaves.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= branches)
        .select(branch, "node", F.lit(0).cast("long").alias("back"))
    )
    for level, jump in reversed(list(enumerate(jumps))):
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("back") + 2**level).alias("back")
        )
        path_nodes = (
            join_skewed(path_nodes, jump, "node", "left")
            .select("branch", F.inline(F.array(F.struct("node", "back"), ancestor)))
            .dropna(subset="node")
        )
    return checkpointed(path_nodes)


def _prune_large_trees(
    texts: DataFrame, path_nodes: DataFrame, large_tree: int
) -> DataFrame:
    """Drop messages in large trees that are not on a selected path."""
    tree_key = F.struct("node.conv_id").alias("tree")
    large_keys = checkpointed(
        texts.groupBy(tree_key).count().where(F.col("count") > large_tree)
    )
    if not large_keys.count():
        return texts
    keyed_texts = texts.select("*", tree_key)
    large_keys = broadcast_if_small(large_keys.select("tree"))
    selected = keyed_texts.join(large_keys, "tree", "left_semi").join(
        path_nodes, "node", "left_semi"
    )
    return (
        keyed_texts.join(large_keys, "tree", "left_anti")
        .unionByName(selected)
        .drop("tree")
    )


def format_reply_trees(
    messages: DataFrame,
    replies: DataFrame | None = None,
    branches: int = 1,
    loss_role: str = "assistant",
    large_tree: int = LARGE_TREE_THRESHOLD,
) -> DataFrame:
    """Format the best root-to-leaf paths of each conversation, one row per path.

    ``messages`` has ``conv_id``, ``message_id``, ``role`` and ``text``. ``replies``, by default the
    same table, has both ids, ``parent_id`` and ``score``. Paths are ranked by their mean score;
    ties go to the longer path, then the lower leaf id. The result has ``conv_id``, ``rank``,
    ``leaf_id``, ``score``, ``formatted`` and ``loss_spans``: the end-exclusive code point ranges of
    the texts from ``loss_role``. Paths are not truncated, so each must fit in a single row.

    A null role or text is treated as empty, a null or NaN score as 0, and a null id as a regular
    id. A message whose parent is null or missing is a root; messages in or under a cycle are
    excluded. Rows with the same message id become consecutive turns, ordered by role and text, and
    use their lowest parent id and highest score. Other columns are ignored, and empty input gives
    an empty result.
    """
    path_nodes = best_paths(messages if replies is None else replies, branches)
    content = F.struct(F.col("role").cast("string"), F.col("text").cast("string"))
    texts = messages.select(
        _node_key("message_id"), content.cast("struct<role: string, text: string>")
    )
    texts = _prune_large_trees(texts.toDF("node", "said"), path_nodes, large_tree)

    # Union instead of joining, so that all later steps reuse a single shuffle by conversation.
    positions = path_nodes.select("node", F.struct("branch", "back").alias("place"))
    turns = (
        texts.unionByName(positions, allowMissingColumns=True)
        .select("node.*", "said", "place")
        .repartition("conv_id")
        .withColumn(
            "places",
            F.collect_list("place").over(Window.partitionBy("conv_id", "message_id")),
        )
        .dropna(subset="said")
        .select("conv_id", "said.*", F.inline("places"))
        .withColumns(
            {"header": turn_header(F.col("role")), "text": escape(F.col("text"))}
        )
    )
    running_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy(F.desc("back"), "header", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = F.concat("header", "text", F.lit(TURN_END))
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", turn.alias("turn"))))
    loss_spans = F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span)))
    return (
        turns.withColumn(
            "end",
            (F.sum(F.length(turn)).over(running_window) - len(TURN_END)).cast("int"),
        )
        .groupBy("conv_id", "branch")
        .agg(
            F.array_join(sorted_turns.turn, "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )
        .select("conv_id", "branch.*", "formatted", "loss_spans")
    )
