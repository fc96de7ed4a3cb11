"""The cheapest repair of broken conversations.

Exported chats lose messages, send some twice, cut some short or give them the
wrong role.  For training, a conversation must be an optional system message
and then user and assistant in turn.  Messages can be kept, deleted, given
another role, or inserted with empty text, each at a cost.  A search finds the
edits of least total cost.

The search is a depth-first branch and bound with its own stack.  It keeps the
best complete repair found so far, leaves a branch when its cost and a lower
bound for the rest cannot beat that one, and remembers the best way to each
place and role, which rules out every worse way to the same point.

A conversation of any length is cut into runs.  The repair of a run is searched
for each role that it may start after and end with, and neighbouring runs are
then joined by the same search, so no task holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.numbering import numbered
from touchline.llm.storage import stored

#: Messages of one run, and runs joined at a time.
RUN = 200
RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

#: The initial of the last role so far; empty before the first message.
STATES = ("", "s", "u", "a")
_LEGAL_PAIRS = ("su", "ua", "au")

#: Edits by letter: delete, insert user or assistant, keep, relabel as user or assistant.
#: Their order decides between equally cheap repairs.
_DELETE, _INSERT, _KEEP, _RELABEL = "D", {"u": "I", "a": "J"}, "K", {"u": "R", "a": "S"}
#: What completes a conversation that ends after each state.
_ENDINGS = {"": "", "a": "", "u": "J", "s": "IJ"}

_RUN_TYPE = "first string, last string, illegal long, repairs array<struct<start:string,end:string,cost:long,edits:string>>"


def _next_role(state: str) -> str:
    return "a" if state == "u" else "u"


@lru_cache(maxsize=None)
def message_repairs(code: str) -> dict[str, list[tuple[str, str, int]]]:
    """``(edits, end, cost)`` by starting state for one message.

    ``code`` is the initial of its role and its condition: ``.`` fine, ``~`` cut
    short, ``x`` to be deleted.  An insertion before a deleted message is left
    to the messages after it, which gives the same conversation.
    """
    role, condition = code
    options = {}
    for state in STATES:
        options[state] = [(_DELETE, state, DELETE)]
        if condition == "x":
            continue
        extra = CUT_SHORT * (condition == "~")
        inserted = _next_role(state)
        for before, now, paid in (("", state, extra), (_INSERT[inserted], inserted, extra + INSERT)):
            due = _next_role(now)
            if role == due or (role == "s" and now == ""):
                options[state].append((before + _KEEP, role, paid))
            options[state].append((before + _RELABEL[due], due, paid + RELABEL))
    return options


def cheapest(steps: list[dict[str, list[tuple[str, str, int]]]], start: str, end: str) -> tuple[int, str] | None:
    """The least ``(cost, edits)`` that leads through all ``steps`` from one state to another."""
    bounds = [{end: 0}]
    for options in reversed(steps):
        after = bounds[-1]
        reach = {s: [cost + after[to] for _, to, cost in options.get(s, ()) if to in after] for s in STATES}
        bounds.append({s: min(costs) for s, costs in reach.items() if costs})
    bounds.reverse()
    if start not in bounds[0]:
        return None
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if best and (cost + bounds[at][state], edits) >= best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = (cost, edits)
        if at == len(steps):
            best = (cost, edits)
            continue
        onward = [
            (cost + more + bounds[at + 1][to], edits + letters, to, cost + more)
            for letters, to, more in steps[at].get(state, ())
            if to in bounds[at + 1]
        ]
        stack += [(at + 1, to, paid, path) for _, path, to, paid in sorted(onward, reverse=True)]
    return best


def _joined(steps: list[dict[str, list[tuple[str, str, int]]]], starts: tuple[str, ...]) -> list[dict]:
    found = ((s, e, cheapest(steps, s, e)) for s in starts for e in STATES)
    return [{"start": s, "end": e, "cost": f[0], "edits": f[1]} for s, e, f in found if f]


@lru_cache(maxsize=100_000)
def _message_run(codes: str, starts: tuple[str, ...]) -> tuple[str, str, int, list[dict]]:
    initials = codes[::2]
    illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    steps = [message_repairs(codes[k : k + 2]) for k in range(0, len(codes), 2)]
    return initials[0], initials[-1], illegal, _joined(steps, starts)


def _starts(is_first: bool) -> tuple[str, ...]:
    return STATES[:1] if is_first else STATES


_RUN_FIELDS = ["first", "last", "illegal", "repairs"]


def _repair_messages(run: pd.Series, codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_message_run(c, _starts(r == 0)) for r, c in zip(run, codes)], columns=_RUN_FIELDS)


def _join_runs(run: pd.Series, parts: pd.Series) -> pd.DataFrame:
    rows = []
    for number, members in zip(run, parts):
        steps = []
        for member in members:
            options: dict[str, list[tuple[str, str, int]]] = {}
            for r in member["repairs"]:
                options.setdefault(r["start"], []).append((r["edits"], r["end"], r["cost"]))
            steps.append(options)
        seams = sum(a["last"] + b["first"] not in _LEGAL_PAIRS for a, b in zip(members, members[1:]))
        illegal = seams + sum(m["illegal"] for m in members)
        rows.append((members[0]["first"], members[-1]["last"], illegal, _joined(steps, _starts(number == 0))))
    return pd.DataFrame(rows, columns=_RUN_FIELDS)


@dataclass
class Repairs:
    """``conversations`` has the faults and the cheapest edits of each, ``messages`` the repaired result."""

    conversations: DataFrame
    messages: DataFrame


def _coded(messages: DataFrame) -> DataFrame:
    """Each message's faults, of which the first one counts, and its code for the search."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    ending = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    told = messages.select(
        "conversation", "position", "turn", role.alias("role"), F.md5(text).alias("print"), ending.alias("ending")
    )
    copies = Window.partitionBy("conversation", "role", "print").orderBy("position")
    blank, again = F.col("ending") == "", F.col("copy") > 1
    cut = ~F.col("ending").isin(".", "!", "?")
    fault = F.when(blank, "blank").when(again, "duplicate").when(cut, "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    code = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
        F.when(F.col("fault") == "", ".").when(F.col("fault") == "truncated", "~").otherwise("x"),
    )
    return told.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault).withColumn("code", code)


def _searched(coded: DataFrame, longest: int) -> DataFrame:
    """``(conversation, illegal, best)``, joining runs until each conversation is one."""
    repair_messages, join_runs = F.pandas_udf(_repair_messages, _RUN_TYPE), F.pandas_udf(_join_runs, _RUN_TYPE)
    ordered = F.array_sort(F.collect_list(F.struct("position", "code")))
    runs = (
        coded.groupBy("conversation", F.floor(F.col("position") / RUN).alias("run"))
        .agg(F.array_join(ordered["code"], "").alias("codes"))
        .select("conversation", "run", repair_messages("run", "codes").alias("repaired"))
    )
    while longest > RUN:
        longest = -(-longest // RUN)
        parts = F.array_sort(F.collect_list(F.struct("run", "repaired")))["repaired"]
        following = F.floor(F.col("run") / RUN).alias("next")
        joined = stored(runs, "repaired-runs").groupBy("conversation", following).agg(parts.alias("parts"))
        runs = joined.select("conversation", F.col("next").alias("run"), join_runs("next", "parts").alias("repaired"))

    def completed(repair: Column) -> Column:
        ending = F.lit("")
        for state, letters in _ENDINGS.items():
            ending = F.when(repair["end"] == state, letters).otherwise(ending)
        return F.struct((repair["cost"] + INSERT * F.length(ending)).alias("cost"), F.concat(repair["edits"], ending).alias("edits"))

    return runs.select("conversation", "repaired.illegal", F.array_min(F.transform("repaired.repairs", completed)).alias("best"))


def _edited(messages: DataFrame, searched: DataFrame) -> DataFrame:
    """The messages after their edits, in the order of ``position`` and ``place``."""
    letters = F.regexp_extract_all("best.edits", F.lit("[IJ]*[DKRS]|[IJ]+$"), F.lit(0))
    edits = searched.select("conversation", F.posexplode(letters).alias("position", "letters"))
    edits = edits.withColumn("position", F.col("position").cast("long"))

    def result(letter: Column) -> Column:
        role = F.when(letter.isin("I", "R"), "user").when(letter.isin("J", "S"), "assistant")
        role = role.otherwise(F.coalesce("role", F.lit(" ")))
        return F.struct(role.alias("role"), F.when(letter.isin("I", "J"), "").otherwise(F.col("text")).alias("text"))

    kept = F.filter(F.split("letters", ""), lambda letter: letter.isin("I", "J", "K", "R", "S"))
    return (
        edits.join(messages.select("conversation", "position", "role", "text"), ["conversation", "position"], "left")
        .select("conversation", "position", F.posexplode(F.transform(kept, result)).alias("place", "message"))
        .select("conversation", "position", "place", "message.*")
    )


def repair_conversations(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repairs:
    """Find and apply the cheapest edits that make every conversation well formed.

    Well formed is an optional system message before one or more pairs of user
    and assistant, or nothing at all; roles go by their initials.  Costs: keep
    0, relabel 3, delete 4, insert an empty message 3, and 3 more for every
    message that stays although it is cut short.  Blank messages and repeats of
    an earlier message (same role and text) must go.

    ``conversations`` has, per conversation (as text), ``gaps`` (turn numbers that are
    missing between the first and the last), the counts ``blank``, ``duplicate``
    and ``truncated`` (a message counts for the first that applies; truncated
    means that it does not end in ``.``, ``!`` or ``?``), ``illegal`` (neighbours
    whose roles cannot follow each other), ``cost`` and ``audit``: a letter per
    edit, D, I, K or R.  Among equally cheap edits the audit that sorts first
    counts.  ``messages`` has ``conversation, position, place, role, text``.

    Messages are taken in the order of their turn, those without one first;
    equal turns go by role and text.  Null texts are blank, null roles count as
    a space, and messages without a conversation id form one conversation.
    """
    rows = messages.select(
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.concat(F.lit("+"), F.col(id_col).cast("string")), F.lit("")).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
    )
    placed = numbered(rows, "conversation", ["turn", "role", F.left("text", F.lit(100)), F.xxhash64("text")], "numbered-messages")
    coded = _coded(placed)
    longest = placed.agg(F.max("total")).first()[0] or 0
    searched = stored(_searched(coded, longest), "repairs")
    faults = coded.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    name = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2))).alias("conversation")
    conversations = faults.join(searched, "conversation").select(
        name, "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", F.translate("best.edits", "JS", "IR").alias("audit")
    )
    edited = _edited(placed, searched)
    return Repairs(conversations, edited.select(name, "position", "place", "role", "text"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, running = None, None
    for batch in batches:
        done = []
        for conversation, role, text in zip(batch["conversation"], batch["role"], batch["text"]):
            line = f"{role}:{text}".encode()
            if running is not None and conversation == current:
                running.update(b"\n" + line)
                continue
            if running is not None:
                done.append((current, running.hexdigest()))
            current, running = conversation, hashlib.sha256(line)
        yield pd.DataFrame(done, columns=["conversation", "sha256"])
    if running is not None:
        yield pd.DataFrame([(current, running.hexdigest())], columns=["conversation", "sha256"])


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``(conversation, sha256)`` of each conversation's ``role:text`` lines.

    One task reads a conversation in order but holds only a batch of it.
    """
    ordered = messages.repartition("conversation").sortWithinPartitions("conversation", "position", "place")
    return ordered.select("conversation", "role", "text").mapInPandas(_digests, "conversation string, sha256 string")
