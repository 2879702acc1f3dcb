"""Chat formatting: the best branch of each reply tree as one training text.

A reply tree holds messages with links to what they reply to.  Self-joins that double
their reach each round give every message its score summed up from the root, so a
thread of thousands of replies takes a dozen rounds.  The leaves are ranked by the mean
score of their branch; the chosen branches are then walked from leaf to root by the
same doubled links, and each becomes one conversation.

The template is ``### role: text</turn>`` and a line end for each turn.  In roles and
texts the strings of the template are escaped with a backslash, and can be put back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
# What an escape stands for.  The backslash comes first when escaping, last when undoing.
ESCAPES = (("\\", "\\b"), (TURN_START, "\\h"), (TURN_END, "\\e"))
ROLE_ESCAPES = (*ESCAPES, (ROLE_END, "\\c"))


def escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _reach(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's score and depth from the root, and its links 1, 2, 4, ... up.

    Messages on or below a ring of replies have no root and are left out.
    """
    known = messages.select("tree", "id", "parent").alias("p")
    # A reply to a message that isn't there begins a tree of its own.
    start = messages.alias("m").join(
        known, (F.col("m.tree") == F.col("p.tree")) & (F.col("m.parent") == F.col("p.id")), "left") \
        .select("m.tree", "m.id", F.col("p.id").alias("up"), F.col("m.score").alias("total"),
                F.lit(1).cast("long").alias("depth")).checkpoint()
    links, left = [], None
    while True:
        open_ = start.where(F.col("up").isNotNull()).count()
        if not open_ or open_ == left:
            return start.where(F.col("up").isNull()).select("tree", "id", "total", "depth"), links
        left = open_
        links.append(start.where(F.col("up").isNotNull()).select("tree", "id", "up"))
        above = start.select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("further"))
        # Messages that have reached their root are done and are only looked up.
        done = start.where(F.col("up").isNull())
        start = start.where(F.col("up").isNotNull()).join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")) \
            .unionByName(done).checkpoint()


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, branch, id, place): the messages of the best branches, place 1 at the root.

    ``messages`` has tree, id, parent and score, with ids unique in a tree.  Branches
    rank by mean score, then by length, then by the leaf's id; ``branch`` is the rank.
    """
    scored, links = _reach(messages.select("tree", "id", "parent", F.coalesce(
        F.col("score").cast("double"), F.lit(0.0)).alias("score")))
    parents = messages.select("tree", F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    mean = F.col("total") / F.col("depth")
    leaves = scored.join(parents, ["tree", "id"], "left_anti")
    if per_tree == 1:
        best = leaves.groupBy("tree").agg(
            F.min(F.struct((-mean).alias("a"), (-F.col("depth")).alias("b"), "id")).alias("leaf")) \
            .select("tree", F.lit(1).alias("branch"), F.col("leaf.id").alias("id"),
                    (-F.col("leaf.b")).alias("place"))
    else:
        order = Window.partitionBy("tree").orderBy(-mean, -F.col("depth"), "id")
        best = leaves.withColumn("branch", F.row_number().over(order)) \
            .where(F.col("branch") <= per_tree) \
            .select("tree", "branch", "id", F.col("depth").alias("place"))
    # A message at place p stands for all above it.  The longest links go first: each
    # round adds the message that many places up, so every place is reached once.
    # Each round uses the path twice, so it is stored to keep the plan from doubling.
    path = best.checkpoint()
    for k in range(len(links) - 1, -1, -1):
        above = path.join(links[k], ["tree", "id"]) \
            .select("tree", "branch", F.col("up").alias("id"),
                    (F.col("place") - F.lit(1 << k)).alias("place"))
        path = path.unionByName(above).checkpoint()
    return path


def format_branches(messages: DataFrame, per_tree: int = 1,
                    trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen branch of each reply tree.

    ``messages`` needs tree, id, parent (NULL at a root), role, text and score; other
    columns are ignored.  Returns tree, branch, formatted, and ``loss``: for each turn
    its length in ``formatted``, end mark included, and the start and end (from 0, end
    exclusive) within the turn of the text a model is trained on; these are NULL in
    turns of other roles.  NULL roles and texts count as empty, NULL scores as 0;
    a NULL tree is a tree like any other.  Of messages with the same id in a tree the
    smallest (parent, role, text) stays.  A reply to an absent message is a root.
    """
    whole = messages.select(
        F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("key"),
        F.col("tree").isNull().alias("none"), "tree", "id", "parent",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    whole = whole.select(F.struct("none", "key").alias("tree"), F.col("tree").alias("name"),
                         "id", "parent", "role", "text", "score")
    once = whole.groupBy("tree", "id").agg(
        F.min(F.struct("parent", "role", "text", "score", "name")).alias("m")) \
        .select("tree", "id", "m.*").checkpoint()
    turns = branches(once, per_tree).join(once.select("tree", "id", "name", "role", "text"),
                                          ["tree", "id"])
    head = F.concat(F.lit(TURN_START), escape(F.col("role"), ROLE_ESCAPES), F.lit(ROLE_END))
    body = escape(F.col("text"))
    parts = turns.select("tree", "name", "branch", "place", "role", head.alias("head"),
                         body.alias("body"))
    turn = F.struct("place", F.concat("head", "body", F.lit(TURN_END + "\n")).alias("turn"),
                    F.length("head").alias("before"), F.length("body").alias("inside"),
                    (F.col("role") == trained_role).alias("trained"))
    lists = parts.groupBy("tree", "branch").agg(F.first("name").alias("name"),
                                                F.sort_array(F.collect_list(turn)).alias("turns"))
    loss = F.transform("turns", lambda t: F.struct(
        F.length(t["turn"]).alias("length"),
        F.when(t["trained"], t["before"]).alias("start"),
        F.when(t["trained"], t["before"] + t["inside"]).alias("end")))
    return lists.select(F.col("name").alias("tree"), "branch",
                        F.array_join(F.transform("turns", lambda t: t["turn"]), "")
                        .alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, still escaped, without their end marks."""
    turns = F.split(formatted, F.lit(TURN_END + "\n"))
    return F.slice(turns, F.lit(1), F.greatest(F.size(turns) - 1, F.lit(0)))


def read_role(turn: Column) -> Column:
    role = F.substring_index(turn, ROLE_END, 1)
    return unescape(F.substr(role, F.lit(len(TURN_START) + 1)), ROLE_ESCAPES)


def read_text(turn: Column) -> Column:
    head = F.length(F.substring_index(turn, ROLE_END, 1)) + len(ROLE_END)
    return unescape(F.substr(turn, head + 1))


def threads(transcripts: DataFrame) -> DataFrame:
    """Flat transcripts (conv_id, turn, role, text) as reply trees of one branch each.

    Every row answers the one before it.  Rows with the same turn follow by role and
    text, so no row is lost.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return transcripts.select("conv_id", "turn", "role", "text") \
        .withColumn("id", F.row_number().over(order).cast("long")) \
        .select(F.col("conv_id").alias("tree"), "id",
                F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text",
                F.lit(0.0).alias("score"))


def conversation_digest(transcripts: DataFrame) -> DataFrame:
    """Every transcript formatted, read back from the formatted text and summed up.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each
    turn), loss_chars and loss_sha256 (of all text a model is trained on) and
    formatted_chars.
    """
    done = format_branches(threads(transcripts))
    read = done.select("tree", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        read_role(t), F.lit("\n"), read_text(t), F.lit("\n"))), "")
    trained = F.array_join(F.zip_with("turns", "loss", lambda t, at: F.when(
        at["start"].isNotNull(), unescape(F.substr(t, at["start"] + 1, at["end"] - at["start"])))
        .otherwise(F.lit(""))), "")
    texts = read.select("tree", F.size("turns").cast("long").alias("n_turns"),
                        told.alias("told"), trained.alias("trained"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    return texts.select(F.col("tree").alias("conv_id"), "n_turns",
                        F.sha2(F.col("told").cast("binary"), 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"),
                        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                        "formatted_chars")
