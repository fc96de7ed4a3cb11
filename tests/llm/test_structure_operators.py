"""Manifest, conversation repair and similarity join against plain Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from touchline.llm import conversation_repair, manifest, token_groups
from touchline.llm.storage import stored

FIELDS = ["doc_id", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def folded(spark, proved):
    steps = manifest.fold_proof(F.col("leaf"), F.col("steps"))
    return proved.withColumn("folded", steps).collect()


@pytest.mark.parametrize("size", [1, 64, 65, 300])
def test_manifest_roots_and_proofs(spark, size):
    rng = random.Random(size)
    rows = [(k, rng.choice(["en", "de", "", None, "é"]), rng.choice([None, "", "née", "x" * 50])) for k in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("node", F.lit("clash")).repartition(3)
    found = {r.id: r for r in folded(spark, manifest.merkle_manifest(table, FIELDS, "lang", "doc_id"))}
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    roots = {lang: root_of([leaf(r) for r in rows if r[1] == lang]) for lang in langs}
    whole = root_of([roots[lang] for lang in langs])
    assert len(found) == size
    for row in rows:
        got = found[row[0]]
        assert (got.leaf, got.subroot, got.root, got.folded) == (leaf(row), roots[row[1]], whole, whole)


def test_manifest_of_repeated_ids_and_of_nothing(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    proved = folded(spark, manifest.merkle_manifest(table, FIELDS, "lang", "doc_id"))
    assert len(proved) == 4 and {r.folded for r in proved} == {r.root for r in proved} and len({r.root for r in proved}) == 1
    assert manifest.merkle_manifest(table.limit(0), FIELDS, "lang", "doc_id").count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(k, "en", f"text {k}") for k in range(70)], "doc_id long, lang string, text string")
    received = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.concat("text", F.when(F.col("doc_id") == 69, "!").otherwise("")))
    proved = manifest.merkle_manifest(table, FIELDS, "lang", "doc_id", carried=received)
    wrong = proved.where(manifest.fold_proof(F.col("carried"), F.col("steps")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [69]


def best_repair(rows):
    """Faults, cost, edits and result by trying every edit of ``(role, text)`` rows."""
    seen, faults = set(), []
    for role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "" if ends[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def rest(at, last, inserted):
        due = {"u": "assistant"}.get(last, "user")
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(cost, letter, message, then):
            found.append((cost + then[0], letter + then[1], message + then[2]))

        if inserted < 3:
            add(3, "I", ((due, ""),), rest(at, due[0], inserted + 1))
        if at < len(rows):
            role, text = rows[at]
            add(4, "D", (), rest(at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] != "")
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    add(more, "K", ((role, text),), rest(at + 1, role[:1], 0))
                add(more + 3, "R", ((due, text),), rest(at + 1, due[0], 0))
        return min(found) if found else (10**9, "", ())

    return faults, rest(0, "", 0)


@pytest.mark.parametrize("run", [3, 200])
def test_repairs_are_the_cheapest(spark, monkeypatch, run):
    monkeypatch.setattr(conversation_repair, "RUN", run)
    rng = random.Random(run)
    # Invented messages, most of them broken on purpose.
    texts = ["Hello there.", "Fine!", "cut off", "", " \n", "Why?", "and then"]
    chats = {c: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 11))] for c in range(60)}
    rows = [(c, t * 2, role, text, "x") for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    rows += [(500, None, None, None, "x"), (501, 4, "user", "Alone.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position string").repartition(4)
    repairs = conversation_repair.repair_conversations(table)
    found = {int(r.conversation): r for r in repairs.conversations.collect()}
    digests = {int(r.conversation): r.sha256 for r in conversation_repair.conversation_digests(repairs.messages).collect()}
    for c, chat in chats.items():
        faults, (cost, audit, result) = best_repair(chat)
        got = found[c]
        assert (got.cost, got.audit, got.gaps) == (cost, audit, len(chat) - 1)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert digests.get(c) == (sha("\n".join(f"{role}:{text}" for role, text in result)) if result else None)
    assert (found[500].audit, found[500].blank, found[501].audit) == ("D", 1, "KI")
    assert conversation_repair.repair_conversations(table.limit(0)).conversations.count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_TOKENS", 300)
    monkeypatch.setattr(token_groups, "GROUP_VISITS", 3)
    rng = random.Random(8)
    bases = [[rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(rng.randint(3, 150))] for _ in range(12)]
    texts = [None, "", " \t", "one", "One", "two words"]
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                old, new = component[a], component[b]
                component = [min(old, new) if c in (old, new) else c for c in component]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in token_groups.similar_documents(table).collect()}
    assert found == {k: (len(s), component[k]) for k, s in enumerate(sets)}
    assert len(set(component)) < 100


def test_similar_documents_with_odd_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(5, text), (5, "something else entirely here now"), (None, text), (9, text), (9, text)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in token_groups.similar_documents(table).collect())
    assert [f[2] for f in found] == [None, 5, 5, 5, 5]
    assert token_groups.similar_documents(table.limit(0)).count() == 0


def test_documents_that_are_almost_similar_do_not_meet_as_pairs(spark, monkeypatch):
    rows = {}

    def counted(table, label):
        result = stored(table, label)
        rows[label] = max(rows.get(label, 0), result.count())
        return result

    monkeypatch.setattr(token_groups, "stored", counted)
    # Made-up copies of one text with three words changed in each, so that any two share less than 80 per cent.
    rng = random.Random(3)
    texts = []
    for changed in {tuple(sorted(rng.sample(range(5, 170, 5), 3))) for _ in range(300)}:
        words = [f"w{k}" for k in range(174)]
        for k in changed:
            words[k] = f"changed{len(texts)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert token_groups.similar_documents(table).where("doc_id = component_id").count() == len(texts)
    assert max(rows.values()) < len(texts) * (len(texts) - 1) / 4
