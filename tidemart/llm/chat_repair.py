"""Conversations with impossible role orders, repaired at the least cost and rendered.

Legal turns form an automaton: an optional system message, then user and assistant in
turn. Dynamic programming over its states chooses for every turn whether to keep it,
relabel it, merge it into the message before, or insert an empty message first.

A conversation is worked on in blocks of a bounded number of turns. What a block costs
from each state to each other is a small matrix; matrices of consecutive blocks combine,
so that the repair is optimal over the whole conversation, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table
from tidemart.operators.order import with_ordinal

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
#: Which message may follow which.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
BLOCK_TURNS = 512
INFINITE = float("inf")
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _moves(role: int | None) -> dict[tuple[int, int], tuple[int, str, int | None]]:
    """The cheapest way to place a turn of ``role``, by state before and after: cost, action
    and the role of a message inserted before it. Earlier options win ties."""
    out: dict[tuple[int, int], tuple[int, str, int | None]] = {}
    for before, after in product(STATES, (SYSTEM, USER, ASSISTANT)):
        label = 0 if role == after else RELABEL
        options = []
        if after in FOLLOWS[before]:
            options.append((label, "relabel" if label else "keep", None))
        if after == before:
            options.append((label + MERGE, "merge", None))
        options += [(label + INSERT, "insert", extra) for extra in FOLLOWS[before] if after in FOLLOWS[extra]]
        if options:
            out[before, after] = min(options, key=lambda option: option[0])
    return out


MOVES = {role: _moves(role) for role in (SYSTEM, USER, ASSISTANT, None)}


def costs(roles: list[str | None], start: int) -> list[list[float]]:
    """The least cost to be in each state after each turn, coming from ``start``."""
    rows = [[0.0 if state == start else INFINITE for state in STATES]]
    for role in roles:
        now = [INFINITE] * len(STATES)
        for (before, after), (cost, _, _) in MOVES[ROLES.get(role)].items():
            now[after] = min(now[after], rows[-1][before] + cost)
        rows.append(now)
    return rows


def repair(roles: list[str | None], start: int = START, end: int | None = None) -> list[tuple[int, str, int | None]]:
    """For every turn its role, action and inserted role, at the least total cost from state
    ``start`` to ``end``, or to the cheapest state. The first state wins a tie."""
    rows = costs(roles, start)
    state = rows[-1].index(min(rows[-1])) if end is None else end
    out = []
    for k in range(len(roles), 0, -1):
        moves = MOVES[ROLES.get(roles[k - 1])]
        before = next(s for s in STATES if (s, state) in moves and rows[k - 1][s] + moves[s, state][0] == rows[k][state])
        out.append((state, *moves[before, state][1:]))
        state = before
    return out[::-1]


def render(text: str | None, role: int, action: str, extra: int | None, first: bool, last: bool) -> str:
    """One turn's part of the rendered conversation; the parts of all turns, in order, make it up.
    Markup inside a text is broken up, so that it can't pose as a turn."""
    body = (text or "").replace("<|", "< |")
    if action == "merge":
        return "\n\n" + body + CLOSE * last
    inserted = OPEN.format(NAMES[extra]) + CLOSE if extra is not None else ""
    return CLOSE * (not first) + inserted + OPEN.format(NAMES[role]) + body + CLOSE * last


def _per_run(work: Callable[[list[dict]], list[dict]], keys: tuple[str, ...], schema: pa.Schema):
    """``work`` on every run of rows with equal ``keys``, in partitions sorted by them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for _, group in groupby(rows(batches), key=lambda row: tuple(row[k] for k in keys)):
            out += work(list(group))
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _block_costs(turns: list[dict]) -> list[dict]:
    roles = [turn["role"] for turn in turns]
    return [{**{k: turns[0][k] for k in ("conv_id", "block")}, "cost": [c for s in STATES for c in costs(roles, s)[-1]]}]


def _block_states(blocks: list[dict]) -> list[dict]:
    """The states between the blocks of one conversation on its cheapest way."""
    rows = [[0.0, INFINITE, INFINITE, INFINITE]]
    for block in blocks:
        rows.append([min(rows[-1][s] + block["cost"][4 * s + t] for s in STATES) for t in STATES])
    state, out = rows[-1].index(min(rows[-1])), []
    for k in range(len(blocks), 0, -1):
        cost = blocks[k - 1]["cost"]
        before = next(s for s in STATES if rows[k - 1][s] + cost[4 * s + state] == rows[k][state])
        out.append({"conv_id": blocks[0]["conv_id"], "block": blocks[k - 1]["block"], "enter": before, "leave": state,
                    "final": k == len(blocks)})
        state = before
    return out


def _rendered(turns: list[dict]) -> list[dict]:
    fixed = repair([turn["role"] for turn in turns], turns[0]["enter"], turns[0]["leave"])
    return [
        {"conv_id": turn["conv_id"], "position": turn["position"], "turn": turn["turn"], "role": NAMES[role], "action": action,
         "inserted": NAMES.get(extra), "rendered": render(turn["text"], role, action, extra, turn["position"] == 0,
                                                          turn["final"] and k == len(turns) - 1)}
        for k, (turn, (role, action, extra)) in enumerate(zip(turns, fixed, strict=True))
    ]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, action, inserted, rendered`` for every row of ``turns``
    (``conv_id, turn, role, text``).

    ``role`` is the repaired one, ``inserted`` that of an empty message put before the
    turn. The ``rendered`` parts of a conversation, joined by ``position``, are its chat
    text. Turns are ordered by ``turn`` (nulls last), then role and a hash of the text; repeated rows
    are turns of their own. An unknown or null role may become any, a null text is
    empty, and rows with a null ``conv_id`` are one conversation.
    """
    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    order = [key for c in ("turn", "role") for key in (F.isnull(c), c)] + [F.xxhash64("text")]
    placed = with_ordinal(own, order, "position", group_by=["conv_id"])
    placed = stored(placed.withColumn("block", F.floor(F.col("position") / BLOCK_TURNS)))

    key = [("conv_id", pa.int64()), ("block", pa.int64())]
    blocks = placed.select("conv_id", "block", "position", "role").repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", "position"
    ).mapInArrow(_per_run(_block_costs, ("conv_id", "block"), pa.schema([*key, ("cost", pa.list_(pa.float64()))])),
                 "conv_id long, block long, cost array<double>")
    states = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _per_run(_block_states, ("conv_id",), pa.schema([*key, ("enter", pa.int64()), ("leave", pa.int64()), ("final", pa.bool_())])),
        "conv_id long, block long, enter long, leave long, final boolean",
    ).withColumnsRenamed({"conv_id": "of", "block": "part"})
    result = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("action", pa.string()), ("inserted", pa.string()), ("rendered", pa.string())])
    return (
        placed.join(states, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
        .drop("of", "part").repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
        .mapInArrow(_per_run(_rendered, ("conv_id", "block"), result),
                    "conv_id long, position long, turn long, role string, action string, inserted string, rendered string")
    )


def chat_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return repair_conversations(table(spark, data_dir, "conversations"))
