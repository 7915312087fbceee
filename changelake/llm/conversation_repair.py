"""Cheapest repair of damaged conversations, and what is wrong with them.

A sound conversation is empty, or an optional system turn and then pairs of user and
assistant turns. Every turn is reduced to one sign for its role and fault, so that a
conversation is a short word, its signature.

Signatures are read from the end. Ends of conversations that leave the same choices open
share one node of a word graph, whatever they say; a node holds, for each state of the
grammar, the cost to go and the first edit of the best way on. The graph of all
signatures has a few dozen nodes. It is built once, from the end, and serves all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # more for every truncated turn that stays

# States of the grammar: at the start, after a system, a user and an assistant turn.
# Which role initials may follow, and where they lead.
MOVES = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SOUND_ENDS = (0, 3)
# The role that a new or changed turn takes in each state.
WANTED = ["user", "user", "assistant", "user"]

# Signs of turns by fault, for the roles system, user, assistant and any other.
SIGNS = {"": "suao", "truncated": "SUAO", "blank": "0123", "duplicate": "4567"}
_ROLE_OF = str.maketrans("".join(SIGNS.values()), "suao" * 4)


def _with_inserts(direct: list[tuple[float, str, int]]) -> tuple[tuple[float, str, int], ...]:
    """The best of going on directly and of inserting a turn first, in every state; ties take the smaller letter."""
    best = list(direct)
    # Two inserts in a row lead back to where they began, except from the first two states.
    for states in ((2, 3), (0, 1)):
        known = list(best)
        for state in states:
            to = MOVES[state][WANTED[state][0]]
            best[state] = min(best[state], (known[to][0] + COSTS[INSERT], INSERT, to))
    return tuple(best)


def _before(sign: str, after: tuple) -> tuple[tuple[float, str, int], ...]:
    """Cost to go, first edit and next state, from every state, for a turn with `sign` in front of the node `after`."""
    role = sign.translate(_ROLE_OF)
    extra = TRUNCATED_COST if sign in SIGNS["truncated"] else 0
    direct = []
    for state, moves in enumerate(MOVES):
        ways = [(DELETE, 0, state)]
        if sign in SIGNS[""] + SIGNS["truncated"]:
            ways.append((REROLE, extra, moves[WANTED[state][0]]))
            if role in moves:
                ways.append((KEEP, extra, moves[role]))
        direct.append(min((after[to][0] + COSTS[edit] + more, edit, to) for edit, more, to in ways))
    return _with_inserts(direct)


@cache
def word_graph() -> tuple[list[dict[str, int]], list[tuple[tuple[str, int], ...]]]:
    """The nodes of all signatures: by sign, the node of the longer end; and by state, the edit to make and the next state.

    Node 0 is the end. Costs count from the cheapest state, so that ends which differ only by a fixed cost are one node.
    """
    ends = [(0.0 if state in SOUND_ENDS else float("inf"), "", state) for state in range(len(MOVES))]
    nodes = [_with_inserts(ends)]
    place, links = {nodes[0]: 0}, []
    for node in nodes:  # grows while it is read
        links.append({})
        for sign in "".join(SIGNS.values()):
            longer = _before(sign, node)
            least = min(cost for cost, _, _ in longer)
            longer = tuple((cost - least, edit, to) for cost, edit, to in longer)
            if longer not in place:
                place[longer] = len(nodes)
                nodes.append(longer)
            links[-1][sign] = place[longer]
    return links, [tuple((edit, to) for _, edit, to in node) for node in nodes]


def cheapest_edits(signature: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound."""
    links, edits = word_graph()
    path = np.zeros(len(signature) + 1, dtype=np.int32)
    node = 0
    for i in range(len(signature) - 1, -1, -1):
        node = links[node][signature[i]]
        path[i] = node
    audit, cost, state, i = [], 0, 0, 0
    while True:
        edit, state = edits[path[i]][state]
        if not edit:
            return cost, "".join(audit)
        audit.append(edit)
        cost += COSTS[edit]
        if edit != INSERT:
            if edit != DELETE and signature[i] in SIGNS["truncated"]:
                cost += TRUNCATED_COST
            i += 1


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns under fixed names. Null roles and texts are empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        text.alias("text"),
        # Rows of one turn are told apart and put in order by role and text. These two stand for the text.
        F.substring(text, 1, 32).alias("opening"),
        F.md5(text).alias("digest"),
    )


ORDER = ["turn", "role", "opening", "digest"]  # null turns come first


def _sign() -> Column:
    """The sign of a turn; `copy` counts the rows of the conversation with the same role and text so far."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    signs = {fault: F.translate(role, SIGNS[""], signs) for fault, signs in SIGNS.items()}
    return (
        F.when(F.col("last") == "", signs["blank"])
        .when(F.col("copy") > 1, signs["duplicate"])
        .when(~F.col("last").isin(".", "!", "?"), signs["truncated"])
        .otherwise(signs[""])
    )


def _report(conv: pa.Array, signature: str, turns: list[np.ndarray]) -> list:
    numbers = np.concatenate(turns)  # in order
    gaps = int(numbers[-1]) - int(numbers[0]) - int((numbers[1:] != numbers[:-1]).sum()) if len(numbers) else 0
    counts = [sum(map(signature.count, SIGNS[fault])) for fault in ("blank", "duplicate", "truncated")]
    roles = signature.translate(_ROLE_OF)
    illegal = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
    return [conv, gaps, *counts, illegal, *cheapest_edits(signature)]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted turns; a conversation is held as one sign and number a turn."""
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    conv, signs, turns = None, [], []
    for batch in batches:
        done = []
        text = "".join(batch["sign"].to_pylist())
        known = batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        numbers = batch["turn"].fill_null(0).to_numpy()
        starts = np.flatnonzero(batch["place"].to_numpy() == 1).tolist()
        for i, (a, b) in enumerate(zip([0, *starts], [*starts, len(text)])):
            if i:  # what comes before the first start belongs to the last batch's conversation
                if conv is not None:
                    done.append(_report(conv, "".join(signs), turns))
                conv, signs, turns = batch["conv"].slice(a, 1), [], []
            signs.append(text[a:b])
            turns.append(numbers[a:b][known[a:b]])
        if done:
            yield _batch(done, names)
    if conv is not None:
        yield _batch([_report(conv, "".join(signs), turns)], names)


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    """A batch of rows whose first value is an array of one element, of any type."""
    first, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.concat_arrays(first), *[pa.array(x) for x in others]], names=names)


def audit_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """What is wrong with every conversation, and the cheapest way to repair it.

    Returns one row per conversation: `conv_col`; gaps (turn numbers that are missing);
    blank, duplicate and truncated (turns by their first fault: no text, role and text
    seen earlier, last character not one of .!?); illegal (neighbours whose roles may not follow each
    other); cost, and audit: one letter per edit in order, K(eep), R(erole), D(elete) and I(nsert),
    the first in the alphabet of equally cheap ones. Blank and duplicate turns must go.

    Turns without a number come first; rows with one number are ordered by role and
    text. Null roles count as unknown ones, null texts as blank. A null in `conv_col` is a
    conversation like any other. An empty table gives no row.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    # Only what faults and order need is shuffled, not the texts.
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1).alias("last")
    narrow = rows.select("conv", "turn", "role", "opening", "digest", last).repartition("conv")
    copies = Window.partitionBy("conv", "role", "digest").orderBy(*ORDER)
    signs = narrow.withColumn("copy", F.row_number().over(copies)).withColumn("sign", _sign())
    placed = signs.withColumn("place", F.row_number().over(Window.partitionBy("conv").orderBy(*ORDER, "copy")))
    schema = T.StructType(
        [
            rows.schema["conv"],
            *[T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
            T.StructField("audit", T.StringType()),
        ]
    )
    return placed.select("conv", "turn", "sign", "place").mapInArrow(_reports, schema).withColumnRenamed("conv", conv_col)


_EMPTY = pa.scalar("", pa.string())


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits to turns; each conversation begins with a row that holds its audit."""
    audit, at, state, place = "", 0, 0, 0
    for batch in batches:
        audits, roles = batch["audit"].to_pylist(), batch["role"].to_pylist()
        out: list[tuple[int, int | None, int, str, str]] = []
        for row, (begins, role) in enumerate(zip(audits, roles)):
            if begins is not None:
                audit, at, state, place = begins, 0, 0, 0
            else:
                edit = audit[at]
                at += 1
                if edit != DELETE:
                    role = role if edit == KEEP else WANTED[state]
                    state, place = MOVES[state][role[0]], place + 1
                    out.append((row, row, place, edit, role))
            while audit[at : at + 1] == INSERT:
                role, at = WANTED[state], at + 1
                state, place = MOVES[state][role[0]], place + 1
                out.append((row, None, place, INSERT, role))
        if out:
            row, text, places, edits, role = zip(*out)
            columns = [batch["conv"].take(pa.array(row)), pa.array(places, pa.int64()), pa.array(edits), pa.array(role)]
            texts = batch["text"].take(pa.array(text, pa.int64())).fill_null(_EMPTY.cast(batch["text"].type))
            yield pa.RecordBatch.from_arrays([*columns, texts], names=["conv", "place", "edit", "role", "text"])


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation of repaired turns, as lines of role:text; only the running digest is held."""
    conv, digest = None, hashlib.sha256()
    for batch in _edit(batches):
        done = []
        for i, (place, role, text) in enumerate(zip(*[batch[c].to_pylist() for c in ("place", "role", "text")])):
            if place == 1:
                if conv is not None:
                    done.append([conv, digest.hexdigest()])
                conv, digest = batch["conv"].slice(i, 1), hashlib.sha256()
            digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if done:
            yield _batch(done, ["conv", "sha256"])
    if conv is not None:
        yield _batch([[conv, digest.hexdigest()]], ["conv", "sha256"])


def _beside_audits(turns: DataFrame, audits: DataFrame, conv_col: str, *columns: str) -> DataFrame:
    """Turns in order, each conversation in one task and behind a row with its audit."""
    rows = _turns(turns, conv_col, *columns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.col(conv_col).alias("conv"), "audit")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv")
    ordered = both.sortWithinPartitions("conv", F.desc_nulls_last("audit"), *ORDER)
    return ordered.select("conv", "audit", "role", "text")


def repair_conversations(
    turns: DataFrame,
    audits: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns after the edits that `audit_conversations` found for them.

    Returns `conv_col`, place (from 1), edit (K, R or I), role and text; inserted turns have an
    empty text. Conversations of which nothing is left have no row.
    """
    rows = _beside_audits(turns, audits, conv_col, turn_col, role_col, text_col)
    schema = T.StructType([rows.schema["conv"], *T.StructType.fromDDL("place bigint, edit string, role string, text string")])
    return rows.mapInArrow(_edit, schema).withColumnRenamed("conv", conv_col)


def fingerprint_repairs(
    turns: DataFrame,
    audits: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """`conv_col` and the SHA-256 of every conversation after `repair_conversations`, as lines of role:text.

    Conversations of which nothing is left have no row. A digest runs over a conversation from
    first to last, so each one is read by one task, in a stream.
    """
    rows = _beside_audits(turns, audits, conv_col, turn_col, role_col, text_col)
    schema = T.StructType([rows.schema["conv"], T.StructField("sha256", T.StringType())])
    return rows.mapInArrow(_fingerprint, schema).withColumnRenamed("conv", conv_col)
