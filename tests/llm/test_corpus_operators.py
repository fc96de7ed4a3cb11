"""The corpus operators against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import conversations, mixing, near_duplicates, nearest_neighbours, packing, quality_classifier
from touchline.llm import quality_rules, repeated_passages, token_files, toxicity
from touchline.llm.components import connected_components
from touchline.llm.tokens import TextEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ta", "re", "mo", "li", "su", "é", "Ka") for b in ("n", "lo", "rit", "se.", "x,", "u")]


def sentence(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Null, blank, short, repeated, near-repeated, long and strangely spaced texts."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120), sentence(rng, 30)
    near = base.split(" ")
    near[7] = "changed"
    out = [None, "", "  \n", "one", "two words", base, base, " ".join(near), f"{sentence(rng, 20)} {passage} end", "x" * 60]
    out += [f"start {passage}\n{sentence(rng, 9)}", "a   b \n c", "same line\nsame line\n\nsame line", sentence(rng, 5000), "x" * 300]
    return out + [sentence(rng, rng.randint(1, 90)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, t, None if k % 7 == 0 else "en", "ab"[k % 2], 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_a_comparison_of_all_pairs(docs, empty, texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    for block in (2, 2000):
        found = by_id(near_duplicates.near_duplicates(docs.withColumn("kept", F.lit("x")), block_documents=block))
        assert [(found[3 * k].n_shingles, found[3 * k].component_id) for k in range(len(texts))] == [
            (len(s), 3 * x) for s, x in zip(sets, label)
        ]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 80), (80, 90), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {90: 80}


@pytest.mark.parametrize("index_bytes", [1_000_000, 200])
def test_repeated_passages_match_a_search_for_every_string(docs, empty, texts, index_bytes):
    judged = repeated_passages.repeated_passages(docs, index_bytes=index_bytes).collect()
    assert len(judged) == len(texts)
    found = {r.doc_id: r.lost for r in judged if r.lost}
    seen: set[bytes] = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for at in range(len(data) - 49):
            own.add(data[at : at + 50])
            if data[at : at + 50] in seen:
                gone[at : at + 50] = b"\1" * 50
        seen |= own
        if any(gone):
            row = found.pop(3 * k)
            assert (row.n_removed, row.n_spans) == (sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""))
            assert bytes(row.kept_text) == bytes(b for b, g in zip(data, gone) if not g)
    assert not found
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_rows_with_one_id_each_lose_their_own_passages(spark):
    rng = random.Random(8)
    shared, long, short = sentence(rng, 40), sentence(rng, 400), sentence(rng, 15)
    texts = [(1, shared), (2, f"{long} {shared}"), (2, f"{shared} {short}"), (2, f"{shared} {short}"), (2, None), (None, shared), (3, short)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, lost string")
    found = Counter((r.doc_id, r.text, bytes(r.lost.kept_text).decode() if r.lost else None) for r in repeated_passages.repeated_passages(docs).collect())
    left = {texts[1]: long + " ", texts[2]: " " + short, texts[6]: ""}
    # The blank beside the shared passage belongs to no repeated string, unless another row holds it too.
    assert found == Counter((*row, left.get(row)) for row in texts)


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_figures_and_adaptive_limits(spark, docs, empty, texts):
    found = by_id(quality_rules.quality_rules(docs))
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        q = found[3 * k].quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == figures(text)
        assert q.base_failed == (q.n_words < 50 or 100 * q.n_repeat_words > 50 * q.n_words)
    rng = random.Random(1)
    rows = [(k, sentence(rng, 80), "en", "a", 0) for k in range(40)]
    rows.append((99, re.sub(r"(\w+)", r"\1***", sentence(rng, 80)), "en", "a", 0))
    judged = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)))
    assert [k for k, r in judged.items() if not r.quality.kept] == [99]
    assert quality_rules.quality_rules(empty).count() == 0


def test_repetition_far_above_its_group_is_rejected(spark):
    rng = random.Random(2)
    rows = [(k, "\n".join(sentence(rng, 10) for _ in range(10)), "en", "a", 0) for k in range(40)]
    passage = sentence(rng, 47)
    rows.append((97, f"{passage} {sentence(rng, 106)} {passage}", "en", "a", 0))
    rows.append((98, "\n".join([sentence(rng, 90), *["read more"] * 12]), "en", "a", 0))
    rows.append((99, "\n".join([*(sentence(rng, 20) for _ in range(5)), *["read more"] * 2]), "en", "a", 0))
    judged = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)))
    assert not any(r.quality.base_failed for r in judged.values())
    assert [k for k, r in judged.items() if not r.quality.kept] == [97, 98]


def test_mixing_reaches_its_weights_and_repeats(spark, docs, empty):
    many = spark.range(20_000).selectExpr("id as doc_id", "'abcd' as text", "if(id % 10 = 0, 'small', 'big') as source", "7 as copy")
    first = mixing.mix_sources(many, {"small": 1, "big": 1}).groupBy("source").count().collect()
    assert first and all(abs(r["count"] - 10_000) < 500 for r in first)
    assert mixing.mix_sources(docs).exceptAll(mixing.mix_sources(docs)).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_text_encoder_gives_the_librarys_ids(texts):
    encoder, library, rng = TextEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path()), random.Random(5)
    odd = ["".join(rng.choice("  \n\taBé.,'s1\xa0漢-\r") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    special = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "<|endof text|> c"]
    for batch in (odd, [t or "" for t in texts], special, []):
        ids, counts = encoder.encode(batch)
        ends = np.cumsum(counts)
        want = [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends - counts, ends)] == want


def test_token_files_return_every_id(spark, docs, empty, texts, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/t", vocabulary_path(), block_tokens=500)
    found, start, encoder = by_id(token_files.read_token_files(spark, f"{scratch_dir}/t")), 0, TextEncoder(vocabulary_path())
    for k, text in enumerate(texts):
        ids = np.append(encoder.encode([text or ""])[0], 0).astype("<u4")
        row = found[3 * k]
        assert (row.start, row.n_tokens, bytes(row.tokens)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch_dir}/e", vocabulary_path())
    assert token_files.read_token_files(spark, f"{scratch_dir}/e").count() == 0


def test_ids_of_all_byte_lengths_survive_coding():
    ids = np.random.default_rng(0).permutation(np.repeat(np.arange(70_000, dtype=np.uint32) * 61_000, 2))[:139_999]
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_packing_is_gapless_and_as_good_as_best_fit(docs, empty, texts):
    packed = packing.pack_best_fit(packing.token_pieces(docs, vocabulary_path(), capacity=64), capacity=64).collect()
    fill: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == fill.get(row.sequence_id, 0)
        fill[row.sequence_id] = row.offset + row.length
    assert max(fill.values()) <= 64 and {r.doc_id for r in packed} == {3 * k for k in range(len(texts))}
    rooms: list[int] = []
    for length in sorted((r.length for r in packed), reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - length)
    assert len(fill) == len(rooms)
    assert packing.pack_best_fit(packing.token_pieces(empty, vocabulary_path())).count() == 0


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.normal(size=8).tolist() for k in range(400)} | {k: [1.0] * 8 for k in range(400, 460)}
    odd = {900: None, 901: [0.0] * 8, 902: [float("nan")] * 8, 903: [None] + [1.0] * 7, 904: [1.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours.nearest_neighbours(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in [k for k in vectors if k % 20 == 0]:
        scores = {k: float(np.dot(vectors[query], v)) for k, v in vectors.items() if k != query}
        best = sorted(scores, key=lambda k: (-round(scores[k], 9), k))[:20]
        assert len(found[query]) == 20 and all(abs(scores[k] - s) < 1e-9 for k, s in found[query])
        hits += len(set(best) & {k for k, _ in found[query]})
    assert hits >= 0.9 * 20 * 23
    few = table.where("vec_id < 5 or vec_id >= 900")
    assert nearest_neighbours.nearest_neighbours(few, F.col("id") == 0).count() == 4
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.col("id") == 0).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(3)
    vectors = {k: rng.normal(size=4 if k % 2 else 6).tolist() for k in range(60)} | {60: [1.0] * 9}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, F.col("id").isin(10, 11, 60), neighbours=5).collect()
    for query in (10, 11):
        alike = [k for k in vectors if k != query and len(vectors[k]) == len(vectors[query])]
        assert {r.vec_id for r in found if r.query_id == query} <= set(alike)
    assert [sum(r.query_id == q for r in found) for q in (10, 11, 60)] == [5, 5, 0]


@pytest.mark.parametrize("fit, label", [(quality_classifier.fit_quality, "quality"), (toxicity.fit_toxicity, "toxic")])
def test_classifiers_on_held_out_texts(spark, docs, empty, fit, label):
    rng = random.Random(4)
    marked = [(k, sentence(rng, 60) + (" vexbad" * (k % 2)) + " " + sentence(rng, 9), k % 2) for k in range(600)]
    rows = spark.createDataFrame(marked, f"doc_id long, text string, {label} int")
    model = fit(rows.drop(label), rows.where("doc_id < 400").select("doc_id", label))
    scores = by_id(quality_classifier.score_texts(rows, model))
    assert sum((scores[k].score >= 0.5) == (y == 1) for k, _, y in marked[400:]) >= 170
    odd = quality_classifier.score_texts(docs, model)
    assert odd.where("score between 0 and 1").count() == docs.count()
    untrained = fit(empty, rows.select("doc_id", label).limit(0))
    assert {r.score for r in quality_classifier.score_texts(docs, untrained).collect()} == {0.5}


def test_conversations_follow_quotes(spark):
    """The mails are made up for this test."""
    mails = [
        ("a", 1, "Shall we meet?\nOn Monday.", "user"), ("b", 2, "> Shall we meet?\n> On monday\nYes, at ten.", "assistant"),
        ("c", 3, ">> Shall we meet?\n> Yes, at ten.\nGood.", "user"), ("d", 4, "> never written\nWhat?", "user"),
        ("e", 5, None, "user"), ("f", 6, ">\n", "user"), ("g", 7, "> Shall we meet? On Monday.\nNo.", "user"), (None, 8, "x", "user"),
        ("a", 9, "sent again", "user"),
    ]
    table = spark.createDataFrame(mails, "message_id string, sent_at long, text string, role string")
    found = {r.message_id: (r.conversation_id, r.position, r.depth, r.text) for r in conversations.link_conversations(table).collect()}
    assert found == {
        "a": ("a", 1, 0, "Shall we meet?\nOn Monday."), "b": ("a", 2, 1, "Yes, at ten."), "g": ("a", 3, 1, "No."),
        "c": ("a", 4, 2, "Good."), "d": ("d", 1, 0, "What?"), "e": ("e", 1, 0, ""), "f": ("f", 1, 0, ""),
    }
    assert conversations.link_conversations(table.limit(0)).count() == 0


def test_replies_find_their_parent_by_deeper_and_partial_quotes(spark):
    """The mails are made up for this test."""
    mails = [
        ("a1", 1, "Is the hall free?"), ("b1", 2, "Is the bus late?"), ("a2", 3, "> Is the hall free?\nYes."),
        ("b2", 4, "> Is the bus late?\nYes."), ("a3", 5, ">> Is the hall free?\n> Yes.\nGreat."),
        ("c1", 6, "The first point.\n\nThe second\npoint."), ("c2", 7, "> The second point.\nNot so."),
        ("d1", 8, "> The first point.\nAgreed.\n> Not so.\nWhy?"), ("b3", 9, ">> Is the bus late?\n> Yes.\nPity."),
    ]
    table = spark.createDataFrame([(*mail, "user") for mail in mails], "message_id string, sent_at long, text string, role string")
    found = {r.message_id: r.parent_id for r in conversations.link_conversations(table).collect()}
    assert found == {
        "a1": None, "b1": None, "c1": None, "a2": "a1", "b2": "b1", "a3": "a2", "b3": "b2", "c2": "c1", "d1": "c1",
    }


def test_pipeline_stages_keep_the_document_columns(spark, docs, empty):
    import corpus_pipeline

    for rows in (docs, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, "").dtypes == docs.dtypes, name


def test_pipeline_drops_near_copies_from_80_per_cent(spark):
    import corpus_pipeline

    rng, rows = random.Random(6), []
    for k in range(30):
        words = [f"{w}{rng.random()}" for w in sentence(rng, 104).split(" ")]
        rows.append((k, " ".join(words), "en", "a", 0))
        words[30], words[60] = "changed", "twice"
        rows.append((k + 100, " ".join(words), "en", "a", 0))
    assert 0.80 < len(shingles(rows[0][1]) & shingles(rows[1][1])) / len(shingles(rows[0][1]) | shingles(rows[1][1])) < 0.85
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(30))


def test_pipeline_judges_each_row_by_its_own_text(spark):
    import corpus_pipeline

    rng = random.Random(8)
    good = [sentence(rng, 80) for _ in range(3)]
    rows = [(None, "short", "en", "a", 0), (None, good[0], "en", "a", 0), (7, good[1], None, "a", 0), (7, "short", None, "a", 0)]
    rows += [(8, None, "en", None, 0), (9, good[2], "en", None, 0)]
    left = corpus_pipeline.drop_poor_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.text for r in left.collect()) == sorted(good)


def test_pipeline_tells_rows_with_one_id_apart(spark):
    import corpus_pipeline

    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 90) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (2, b), (None, c), (None, c), (None, a), (3, d), (3, None)]
    docs = spark.createDataFrame([(k, t, "en", "a", 0, "x", "y") for k, t in rows], SCHEMA + ", key string, lost string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.dtypes == docs.dtypes
    expected = Counter([(1, a), (2, b), (None, c), (3, d), (3, None)])
    assert Counter((r.doc_id, r.text) for r in left.collect()) == expected
    cut = corpus_pipeline.cut_repeated_passages(spark, left, "")
    assert cut.dtypes == docs.dtypes
    assert Counter((r.doc_id, r.text) for r in cut.collect()) == expected


def test_pipeline_packs_the_documents_it_should(spark, scratch_dir):
    import corpus_pipeline

    rng = random.Random(10)
    good = [sentence(rng, 150) for _ in range(60)]
    shared = sentence(rng, 60)
    rows = [(k, text) for k, text in enumerate(good)]
    rows += [(100, good[0]), (101, good[1] + " end"), (102, "too short"), (103, None), (200, f"{good[2]} {shared}")]
    rows += [(7, sentence(rng, 150)), (None, sentence(rng, 150)), (201, f"{shared} {sentence(rng, 120)}")]
    docs = spark.createDataFrame([(k, t, "en", "ab"[n % 2], len(t or "")) for n, (k, t) in enumerate(rows)], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    own = {k: {t for i, t in rows if i == k} for k, _ in rows}
    own[201] = {rows[-1][1].removeprefix(shared)}
    seen = {r.doc_id for r in packed}
    assert len(seen) > 30 and not seen & {100, 101, 102, 103}
    assert all(tokenizer.decode(np.frombuffer(r.tokens, "<u4")[:-1].tolist()) in own[r.doc_id] for r in packed if r.doc_id != 200)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


def test_high_repetition_rates(spark):
    rates = spark.createDataFrame([("a", 50_000.0), ("b", 2.0), ("c", 0.0), (None, 1.0)], "source string, rate double")
    steps = {r.source: np.array(r.steps) for r in mixing.poisson_steps(rates).collect()}
    assert set(steps) == {"a", "b", None}
    assert np.allclose(steps["b"][:3], np.exp(-2) * np.array([1, 3, 5]))
    assert all(abs(s[-1] - 1) < 1e-9 and (np.diff(s) >= 0).all() for s in steps.values())
    assert abs(np.searchsorted(steps["a"], 0.5) - 50_000) <= 1
