"""Chat formatting with a prefix tree: turns that conversations share at their start are written once.

Every turn becomes a node, told by a digest of all turns up to it, so
conversations with the same beginning share nodes.  The tree is written depth
first without building it in one place: conversations are sorted by their
path of nodes, and each node is written by the first conversation that has it.

Each node says where its characters stand in the tree's text (``start``), what
position ids they have (counted along the conversation, from ``position``), and
which stretches of earlier characters they may attend to (``attends``: the
ancestors, joined where they stand side by side; a node's characters also see
the node's own earlier ones).

Turns look like ``<|role|>``, a line end, the text, ``<|end|>`` and a line end.
Control strings inside roles and texts get a backslash after their first
character, and backslashes are doubled, so nothing in a text can end a turn.
"""

from __future__ import annotations

import re
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches
from rentflow.operators.ranking import rank_within
from rentflow.session import materialize

#: Strings that this and other common chat templates give a meaning to.
CONTROL = re.compile(r"\\|<\||\|>|</?s>|\[/?INST\]|<</?SYS>>")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<\|(.*?)\|>\n(.*)<\|end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"
SUMMED_AT_ONCE = 4096

NODE = ("struct<node:binary,parent:binary,depth:int,position:long,length:long,text:string,"
        "loss_start:long,loss_end:long>")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn, and which of its characters a model learns from."""
    head, body = f"<|{escape(role)}|>\n", escape(text)
    end = len(head) + len(body)
    return f"{head}{body}<|end|>\n", len(head) if role == LEARNED_ROLE else end, end


def _paths(chats: DataFrame) -> DataFrame:
    """One row for each conversation with its nodes, root, leaf and the path that sorts it."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = chats.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def start():
        def path(turns):
            nodes, parent, position = [], b"", 0
            for depth, turn in enumerate(turns):
                text, loss_start, loss_end = render(turn["role"], turn["text"])
                node = blake2b(parent + text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                nodes.append(dict(node=node, parent=parent or None, depth=depth, position=position, length=len(text),
                                  text=text, loss_start=loss_start, loss_end=loss_end))
                parent, position = node, position + len(text)
            return nodes

        def work(ids, turns):
            nodes = [path(t) for t in turns]
            return (ids, nodes, [n[0]["node"] for n in nodes], [n[-1]["node"] for n in nodes],
                    [b"".join(x["node"] for x in n) for n in nodes])
        return work

    return map_batches(grouped, start, f"conv_id long, nodes array<{NODE}>, root binary, leaf binary, path binary")


def _running_total(sizes: DataFrame) -> DataFrame:
    """Adds ``before``: the sum of ``size`` over smaller ranks of the same root, in two steps for large trees."""
    sizes = sizes.withColumn("part", F.floor(F.col("rank") / SUMMED_AT_ONCE))
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("root", "part").agg(F.sum("size").alias("total")).withColumn(
        "earlier", F.coalesce(F.sum("total").over(Window.partitionBy("root").orderBy("part").rowsBetween(*before)), F.lit(0)))
    inner = F.coalesce(F.sum("size").over(Window.partitionBy("root", "part").orderBy("rank").rowsBetween(*before)), F.lit(0))
    return sizes.withColumn("inner", inner).join(parts.drop("total"), ["root", "part"]).withColumn(
        "before", F.col("inner") + F.col("earlier")).drop("inner", "earlier", "part")


def format_chats(chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Formats all conversations (columns ``conv_id, turn, role, text``); returns their tree and their paths.

    The first table has one row for each node: ``root, node, parent, depth,
    text, start, position, length, attends, loss_start, loss_end``; the last two
    bound the characters of ``text`` to learn from.  Texts joined by ``start``
    give each tree's whole text.  The second has ``conv_id, depth, node`` for
    each turn of each conversation.

    Turns are taken by ``turn``, ties by role and text, a null ``turn`` first.
    Null roles and texts count as empty; rows with a null ``conv_id`` are left out.
    """
    paths = materialize(_paths(chats))
    members = paths.select("conv_id", F.explode("nodes").alias("n")).select("conv_id", "n.depth", "n.node")
    # Equal conversations have one leaf, so each path takes part once.
    slim = F.transform("nodes", lambda n: n.dropFields("text"))
    distinct = paths.groupBy("leaf").agg(F.min_by(F.struct("root", "path", slim.alias("nodes")), "conv_id").alias("p"))
    ranked = materialize(rank_within(distinct.select("leaf", "p.*"), ["root"], ["path"]).drop("path"))
    steps = ranked.select("root", "rank", "leaf", F.explode("nodes").alias("n")).select("root", "rank", "leaf", "n.*")
    first = steps.groupBy("node").agg(F.min("rank").alias("first"))
    steps = steps.join(first, "node")
    written = steps.where(F.col("rank") == F.col("first"))
    sizes = written.groupBy("root", "rank").agg(F.sum("length").alias("size"), F.min("position").alias("base"))
    placed = written.join(_running_total(sizes), ["root", "rank"]).select(
        "node", (F.col("before") + F.col("position") - F.col("base")).alias("start"))
    full = steps.join(placed, "node").groupBy("root", "leaf").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "start", "length", "position", "node", "parent", "loss_start", "loss_end",
        (F.col("rank") == F.col("first")).alias("written")))).alias("nodes"))
    layout = map_batches(full, _with_intervals, "root binary, node binary, parent binary, depth int, start long, position long, "
                         "length long, attends array<struct<start:long,end:long>>, loss_start long, loss_end long")
    texts = paths.select(F.explode("nodes").alias("n")).groupBy("n.node").agg(F.first("n.text").alias("text"))
    return layout.join(texts, "node"), members


def _with_intervals():
    def work(roots, leaves, paths):
        rows = []
        for root, nodes in zip(roots, paths):
            seen: list[dict] = []
            for n in nodes:
                if n["written"]:
                    rows.append((root, n["node"], n["parent"], n["depth"], n["start"], n["position"], n["length"],
                                 [dict(s) for s in seen], n["loss_start"], n["loss_end"]))
                if seen and seen[-1]["end"] == n["start"]:
                    seen[-1]["end"] += n["length"]
                else:
                    seen.append({"start": n["start"], "end": n["start"] + n["length"]})
        return list(zip(*rows)) if rows else [[] for _ in range(10)]
    return work


def read_chats(tree: DataFrame, members: DataFrame) -> DataFrame:
    """The conversations of a formatted tree: ``conv_id, turns`` (role and text), ``learned`` text and ``formatted_chars``."""
    part = F.struct("depth", "text", "loss_start", "loss_end")
    whole = members.join(tree.select("node", "text", "loss_start", "loss_end"), "node").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"))

    def start():
        def work(ids, chats):
            turns, learned, sizes = [], [], []
            for parts in chats:
                found = [TURN.fullmatch(p["text"]) for p in parts]
                turns.append([{"role": unescape(m[1]), "text": unescape(m[2])} for m in found])
                learned.append("".join(unescape(p["text"][p["loss_start"]:p["loss_end"]]) for p in parts))
                sizes.append(sum(len(p["text"]) for p in parts))
            return ids, turns, learned, sizes
        return work

    return map_batches(whole, start, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")
